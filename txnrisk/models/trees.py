"""Decision trees as node tables: the common format for storing, scoring and explaining all tree models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.base import OUTPUT, Model, apply_to_feature_batches
from txnrisk.sources import files
from txnrisk.sources.reports import write_table
from txnrisk.sources.tables import read_with_schema, table_path
from txnrisk.vectors import gather, sigmoid

LEAF = -1
MAX_NODES = 20_000_000
NODES_PER_FILE = 1_000_000
SMALL_TREE_NODES = 256
TOP_LEVEL_NODES = 63
MIN_TOP_LEVEL_ROWS = 1 << 12
TESTS_PER_BYTE = 8


class Tree(NamedTuple):
    """Arrays indexed by node, with the root at 0. A row goes left if its ``feature`` is strictly below ``cut``.

    ``cover`` is the training weight that reached a node, and ``value`` is a leaf's contribution to the raw score.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray | None = None
    cover: np.ndarray | None = None

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given one array of values per feature."""
        if len(self.feature) == 1:
            return np.zeros(columns.shape[1], np.uint8)
        if len(self.feature) <= SMALL_TREE_NODES:
            return self.select(columns, range(SMALL_TREE_NODES))
        return self._descend(
            columns,
            (
                self._crown().leaves(columns)
                if columns.shape[1] >= MIN_TOP_LEVEL_ROWS
                else 0
            ),
        )

    def _crown(self) -> Tree:
        """Return the tree truncated to its first ``TOP_LEVEL_NODES`` nodes. Nodes that lose a child become leaves."""
        feature, cut, left, right = (array[:TOP_LEVEL_NODES] for array in self[:4])
        return Tree(
            np.where(np.maximum(left, right) < TOP_LEVEL_NODES, feature, LEAF),
            cut,
            left,
            right,
        )

    def select(self, columns: np.ndarray, codes: Sequence[int]) -> np.ndarray:
        """Return the byte in ``codes`` for each row's leaf by evaluating splits on whole columns.

        At least two leaves must have different codes. For small trees, byte arithmetic is far cheaper than
        lookups. Subtrees whose leaves all share one code are not evaluated.
        """
        if lookup := self._by_shared_tests(columns):
            return gather(np.array(codes, np.uint8)[lookup[0]], lookup[1])
        return _select_from_node(
            list(zip(*(array.tolist() for array in self[:4]), strict=True)),
            0,
            columns,
            codes,
        )

    def _by_shared_tests(
        self, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return an outcome-to-leaf lookup table and each row's outcome, or None if not applicable.

        Applies when many nodes share a few split conditions, as in a symmetric tree. An outcome has one bit
        per distinct split, so a column is read once per distinct split rather than once per node.
        """
        nodes = list(zip(self.feature.tolist(), self.cut.tolist(), strict=True))
        splits = [split for split in dict.fromkeys(nodes) if split[0] != LEAF]
        if len(splits) > TESTS_PER_BYTE or len(nodes) <= 4 * TESTS_PER_BYTE:
            return None
        outcomes = np.zeros(columns.shape[1], np.uint8)
        for feature, cut in reversed(splits):
            outcomes += outcomes
            outcomes += (columns[feature] < cut).view(np.uint8)
        bits = {split: bit for bit, split in enumerate(splits)}
        bit_tree = Tree(
            np.array([bits.get(split, LEAF) for split in nodes]),
            np.ones(len(nodes)),
            self.right,
            self.left,
        )
        return (
            bit_tree._descend(
                np.arange(1 << len(splits)) >> np.arange(len(splits))[:, None] & 1
            ),
            outcomes,
        )

    def stepper(
        self, columns: np.ndarray, rows: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that advances ``rows`` one level down the tree. Rows already at a leaf stay there."""
        offsets = np.maximum(self.feature, 0) * np.intp(columns.shape[1])
        children = np.where(
            self.feature == LEAF, np.arange(len(offsets)), [self.right, self.left]
        ).T.ravel()

        def step(nodes: np.ndarray) -> np.ndarray:
            goes_left = gather(columns, gather(offsets, nodes) + rows) < gather(
                self.cut, nodes
            )
            return gather(children, nodes + nodes + goes_left)

        return step

    def _descend(self, columns: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
        """Traverse from ``start`` to each row's leaf, compacting the active rows whenever half have finished."""
        rows = np.arange(columns.shape[1])
        leaves = nodes = np.full(len(rows), start, np.intp)
        while len(rows):
            step = self.stepper(columns, rows)
            is_active = np.ones(len(rows), bool)
            while 2 * np.count_nonzero(is_active) > len(rows):
                next_nodes = step(nodes)
                nodes, is_active = next_nodes, next_nodes != nodes
            leaves[rows] = nodes
            rows = rows.compress(is_active)
            nodes = nodes.compress(is_active)
        return leaves

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if len(self.feature) <= SMALL_TREE_NODES and (
            lookup := self._by_shared_tests(columns)
        ):
            return gather(self.value[lookup[0]], lookup[1])
        return gather(self.value, self.leaves(columns))


def _select_from_node(
    nodes: list[tuple], node: int, columns: np.ndarray, codes: Sequence[int]
) -> np.ndarray | int:
    """Run ``Tree.select`` on a subtree. A recursive closure would keep ``columns`` alive in a reference cycle."""
    feature, cut, left, right = nodes[node]
    if feature == LEAF:
        return codes[node]
    left_code = _select_from_node(nodes, left, columns, codes)
    right_code = _select_from_node(nodes, right, columns, codes)
    if (
        isinstance(left_code, int)
        and isinstance(right_code, int)
        and left_code == right_code
    ):
        return left_code
    selected = (columns[feature] < cut).view(np.uint8)
    selected *= left_code ^ right_code
    selected ^= right_code
    return selected


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """Trees whose leaf values sum to a raw score, which ``link`` maps to the output.

    ``logistic`` treats the raw score as log-odds, ``mean`` averages it over the trees, and ``isolation``
    treats that average as a normalized path length. With ``member_sizes``, consecutive groups of that many
    trees are separate models, and their outputs are averaged.
    """

    trees: tuple[Tree, ...]
    link: str = "logistic"
    member_sizes: tuple[int, ...] = ()

    @property
    def output_kind(self) -> str:
        return "anomaly" if self.link == "isolation" else "probability"

    def _totals(self, features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        sizes = self.member_sizes or (len(self.trees),)
        totals = np.zeros((len(sizes), len(features)))
        for member, tree in zip(
            np.repeat(np.arange(len(sizes)), sizes), self.trees, strict=True
        ):
            totals[member] += tree.predict(columns)
        return totals

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw score: the sum of its leaf values across all trees."""
        return self._totals(features).sum(axis=0)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the model output for each row of a feature matrix."""
        if self.link == "logistic":
            member_probabilities = sigmoid(self._totals(features))
            return sum(member_probabilities) / len(member_probabilities)
        mean = self.total(features) / len(self.trees)
        return np.exp2(-mean) if self.link == "isolation" else mean

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            OUTPUT, apply_to_feature_batches(df.sparkSession, self.predict)
        )

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        nodes = to_node_table(self.trees)
        nodes_df = spark.createDataFrame(nodes).coalesce(
            1 + len(nodes) // NODES_PER_FILE
        )
        write_table(nodes_df, table_path(folder, "serving_trees"))
        return {"link": self.link, "member_sizes": self.member_sizes}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        link: str = "logistic",
        member_sizes: tuple[int, ...] = (),
    ) -> Self:
        path = files.require_path(spark, table_path(folder, "serving_trees"), "model")
        return cls(
            collect_trees(read_with_schema(spark, path, "serving_trees")),
            link,
            tuple(member_sizes),
        )


def to_node_table(trees: tuple[Tree, ...], first_tree: int = 0) -> pa.Table:
    """Convert trees to an Arrow table with the ``serving_trees`` schema."""
    sizes = [len(tree.feature) for tree in trees]
    nodes = Tree(*map(np.concatenate, zip(*trees, strict=True)))
    return pa.table(
        {
            "tree_no": first_tree + np.repeat(np.arange(len(trees)), sizes),
            "node_no": np.concatenate([np.arange(size) for size in sizes]),
            "feature_pos": nodes.feature.astype(np.int64),
            "cut": nodes.cut.astype(np.float64),
            "left_no": nodes.left.astype(np.int64),
            "right_no": nodes.right.astype(np.int64),
            "leaf_value": nodes.value.astype(np.float64),
            "cover": nodes.cover.astype(np.float64),
        }
    )


def collect_trees(nodes_df: DataFrame) -> tuple[Tree, ...]:
    """Collect a node table of at most ``MAX_NODES`` rows into trees. Tree and node numbers may have gaps."""
    table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if not 0 < len(table) <= MAX_NODES:
        raise ValueError(f"A model must have between 1 and {MAX_NODES} tree nodes")
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    order = np.lexsort((arrays["node_no"], arrays["tree_no"]))
    trees = []
    for rows in np.split(order, 1 + np.flatnonzero(np.diff(arrays["tree_no"][order]))):
        feature = arrays["feature_pos"][rows].astype(np.int32)
        left, right = (
            np.where(
                feature == LEAF,
                LEAF,
                np.searchsorted(arrays["node_no"][rows], arrays[side][rows]),
            )
            for side in ("left_no", "right_no")
        )
        left = left.astype(np.int32)
        right = right.astype(np.int32)
        trees.append(
            Tree(
                feature,
                arrays["cut"][rows],
                left,
                right,
                arrays["leaf_value"][rows],
                arrays["cover"][rows],
            )
        )
    return tuple(trees)
