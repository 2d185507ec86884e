"""Gradient-boosted trees with log loss, trained on histograms that Spark aggregates over all rows.

Trees are built sequentially from the current gradients. Each tree takes one pass per level; its leaf values and
covers are derived from the last histograms. Rows are binned once, and only their log-odds are persisted again.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.base import Learner
from txnrisk.models.binning import Binning, ColumnarBlock, to_columnar_blocks
from txnrisk.models.passes import DistributedBlocks
from txnrisk.models.training import TrainingSet, draw_uniform
from txnrisk.models.trees import LEAF, SMALL_TREE_NODES, Tree, TreeEnsemble
from txnrisk.vectors import gather, sigmoid

GRADIENT, CURVATURE, ROWS = range(3)

EPSILON = 1e-12
CELLS_PER_BATCH = 1 << 13
ROWS_PER_JOINT_CELL = 3
LARGE_HISTOGRAM_CELLS = 1 << 12
MIN_NODES_TO_TRACK = 48

# Gradients and hessians are rounded to multiples of this step, so their sums are exact regardless of partitioning.
QUANTIZATION_STEP = 2.0**-20

_HISTOGRAM_SCALES = np.array([QUANTIZATION_STEP, QUANTIZATION_STEP, 1.0])[
    :, None, None, None
]
_NEW_LEAF = np.array(Tree(feature=[LEAF], cut=[0], left=[LEAF], right=[LEAF])[:4])


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted tree learner and its hyperparameters.

    Trees grow depth-wise, leaf-wise up to ``num_leaves``, or, if ``symmetric``, with one split shared by
    all nodes of a level. ``class_weight`` is ``none``, ``balanced``, or ``positive``, which weights fraud
    rows by ``scale_pos_weight`` (default: non-frauds / frauds). ``gamma`` is the minimum split gain,
    ``min_child_weight`` is the minimum hessian sum of a leaf, and ``reg_alpha`` and ``reg_lambda``
    are the L1 and L2 penalties on leaf values. Without ``second_order``, splits minimise the squared error of
    the gradients. ``max_delta_step``, if set, clips a leaf's Newton step before the learning rate is applied.
    """

    n_estimators: int = 400
    learning_rate: float = 0.05
    max_depth: int | None = None
    num_leaves: int | None = None
    symmetric: bool = False
    second_order: bool = True
    class_weight: str = "none"
    scale_pos_weight: float | None = None
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1e-3
    min_child_samples: int = 1
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    max_bins: int = 32
    max_delta_step: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.max_depth is None and (self.symmetric or self.num_leaves is None):
            raise ValueError("Bound the size of the trees with max_depth or num_leaves")
        if self.class_weight not in ("none", "balanced", "positive"):
            raise ValueError(f"Unknown class_weight {self.class_weight!r}")

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        weights = train.class_weights(self.class_weight == "balanced")
        if self.class_weight == "positive":
            weights[1] = (
                self.scale_pos_weight or train.counts.non_frauds / train.counts.frauds
            )
        return train.run(
            partial(_fit_boosted_trees, self, weights, weights * train.counts)
        )

    def shrunk(self, gradient: np.ndarray) -> np.ndarray:
        """Apply L1 soft-thresholding to gradient sums."""
        return (
            gradient - gradient.clip(-self.reg_alpha, self.reg_alpha)
            if self.reg_alpha
            else gradient
        )


class _HistogramRequest(NamedTuple):
    """A request for one pass of tree ``number``: a histogram of ``features`` for each leaf in ``wanted``."""

    number: int
    features: np.ndarray
    shape: Tree
    wanted: list[int]


def _build_histograms(
    bins: np.ndarray, slots: np.ndarray, slopes: np.ndarray, node_count: int, width: int
) -> np.ndarray:
    """Sum ``slopes`` by node, feature and bin. ``slots`` holds each row's node index; ``bins`` is feature-major."""
    feature_count, row_count = bins.shape
    histograms = np.zeros((node_count, feature_count, width), np.complex128)
    # With enough rows, build the joint histogram of two features in one scatter-add and take its marginals.
    paired_count = (
        feature_count - feature_count % 2
        if row_count >= ROWS_PER_JOINT_CELL * node_count * width**2
        else 0
    )
    offsets = (slots * width**2).astype(np.min_scalar_type(node_count * width**2))
    for feature in range(0, paired_count, 2):
        cells = bins[feature] * offsets.dtype.type(width) + bins[feature + 1] + offsets
        joint = np.zeros((node_count, width, width), np.complex128)
        np.add.at(joint.ravel(), cells.astype(np.intp), slopes)
        histograms[:, feature], histograms[:, feature + 1] = joint.sum(
            axis=2
        ), joint.sum(axis=1)

    # Process features in batches small enough to fit in the CPU cache.
    batch_size = min(feature_count, 1 + CELLS_PER_BATCH // (row_count + 1))
    offsets = (
        slots * (feature_count * width)
        + np.arange(0, batch_size * width, width)[:, None]
    )
    values = np.broadcast_to(slopes, (batch_size, row_count)).ravel()
    for start in range(paired_count, feature_count, batch_size):
        batch = bins[start : start + batch_size]
        np.add.at(
            histograms.ravel()[start * width :],
            (offsets[: len(batch)] + batch).ravel(),
            values[: batch.size],
        )
    return histograms


def _select_features(columns: np.ndarray, features: np.ndarray) -> np.ndarray:
    return columns if len(features) == len(columns) else gather(columns, features, 0)


def _is_partial_tree_of(shape: Tree, tree: Tree) -> bool:
    """Return whether ``tree`` has every split of ``shape`` at the same node. The leaf limit may have pruned some."""
    internal_nodes = np.flatnonzero(shape.feature != LEAF)
    return len(tree.feature) >= len(shape.feature) and all(
        np.array_equal(before[internal_nodes], after[internal_nodes])
        for before, after in zip(shape[:4], tree[:4], strict=True)
    )


@dataclass
class _MarginState:
    """A block's log-odds after the first ``applied`` trees, plus caches that are not serialized.

    ``slopes`` caches the next tree's gradient statistics, and ``leaves`` each row's leaf in ``shape``, the last
    requested partial tree. A row's statistics are packed into one complex number, so a histogram takes one
    scatter-add instead of three: the real part is the gradient, and the imaginary part is the hessian plus
    ``row_unit``, which exceeds any hessian sum in the block and therefore encodes the row count.
    """

    weights: np.ndarray
    row_unit: float
    log_odds: np.ndarray
    applied: int = 0
    slopes: np.ndarray | None = None
    leaves: np.ndarray | None = None
    shape: Tree | None = None

    @classmethod
    def start(
        cls, weights: np.ndarray, base_margin: float, block: ColumnarBlock
    ) -> _MarginState:
        row_unit = 2.0 ** math.ceil(math.log2(weights.take(block.labels).sum() / 2 + 1))
        return cls(weights, row_unit, np.full(len(block.labels), base_margin))

    def __getstate__(self) -> dict:
        return vars(self) | {"slopes": None, "leaves": None, "shape": None}

    def advance(
        self, block: ColumnarBlock, trees: dict[int, Tree], number: int
    ) -> None:
        """Update the log-odds with any ``trees`` before tree ``number`` that have not been applied yet."""
        for tree_index in range(self.applied, number):
            tree = trees[tree_index]
            if self.leaves is not None and _is_partial_tree_of(self.shape, tree):
                self.log_odds = self.log_odds + gather(
                    tree.value, self._one_level_down(block, tree)
                )
            else:
                self.log_odds = self.log_odds + tree.predict(block.columns)
            self.slopes = self.leaves = self.shape = None
        self.applied = number

    def _one_level_down(self, block: ColumnarBlock, tree: Tree) -> np.ndarray:
        """Return each row's leaf in ``tree``, assuming each cached leaf has since been split at most once."""
        return tree.stepper(block.columns, np.arange(len(self.leaves)))(self.leaves)

    def _slopes(self, labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        probability = sigmoid(log_odds)
        scale = gather(self.weights / QUANTIZATION_STEP, labels)
        packed_stats = np.empty(len(labels), np.complex128)
        packed_stats.real = np.rint((probability - labels) * scale) * QUANTIZATION_STEP
        packed_stats.imag = (
            np.rint(probability * (1 - probability) * scale) * QUANTIZATION_STEP
            + self.row_unit
        )
        return packed_stats

    def _marks(self, block: ColumnarBlock, probe: _HistogramRequest) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``probe.wanted``, or 0 if it was not requested."""
        positions = np.zeros(len(probe.shape.feature), np.intp)
        positions[probe.wanted] = np.arange(1, len(probe.wanted) + 1)
        # Caching leaves only pays off if this object is reused across passes, which cached ``slopes`` indicate.
        is_cached = self.slopes is not None and self.applied == probe.number
        if len(positions) <= (MIN_NODES_TO_TRACK if is_cached else SMALL_TREE_NODES):
            return probe.shape.select(block.columns, positions.tolist())
        if not is_cached:
            return gather(positions, probe.shape.leaves(block.columns))
        if self.leaves is None:
            self.leaves = probe.shape.leaves(block.columns).astype(np.intp, copy=False)
        else:
            self.leaves = self._one_level_down(block, probe.shape)
        self.shape = probe.shape
        return gather(positions, self.leaves)

    def measure(
        self,
        block: ColumnarBlock,
        plan: Boosting,
        trees: dict[int, Tree],
        probe: _HistogramRequest,
    ) -> np.ndarray:
        """Compute this block's histograms, in units of ``_HISTOGRAM_SCALES``.

        Below the root, unapplied ``trees`` are evaluated only for rows in the requested leaves.
        """
        if probe.wanted == [0]:
            self.advance(block, trees, probe.number)
            packed_stats = self.slopes = self._slopes(block.labels, self.log_odds)
            if plan.subsample < 1:
                packed_stats = packed_stats * (
                    draw_uniform(block.lots, plan.seed, probe.number) < plan.subsample
                )
            bins = _select_features(block.columns, probe.features)
            slots = np.zeros(len(packed_stats), np.intp)
        else:
            leaf_positions = self._marks(block, probe)
            rows = np.flatnonzero(leaf_positions > 0)
            if plan.subsample < 1:
                rows = rows.compress(
                    draw_uniform(gather(block.lots, rows), plan.seed, probe.number)
                    < plan.subsample
                )
            slots = gather(leaf_positions, rows).astype(np.intp) - 1
            if self.slopes is not None and self.applied == probe.number:
                packed_stats = gather(self.slopes, rows)
                bins = np.array(
                    [gather(block.columns[feature], rows) for feature in probe.features]
                )
            else:
                columns = gather(block.columns, rows, 1)
                margin_updates = (
                    trees[tree_index].predict(columns)
                    for tree_index in range(self.applied, probe.number)
                )
                packed_stats = self._slopes(
                    gather(block.labels, rows),
                    sum(margin_updates, gather(self.log_odds, rows)),
                )
                bins = _select_features(columns, probe.features)
        sums = _build_histograms(
            bins, slots, packed_stats, len(probe.wanted), plan.max_bins
        )
        counts = np.rint(sums.imag / self.row_unit - 0.25)
        return np.array(
            [
                sums.real / QUANTIZATION_STEP,
                (sums.imag - counts * self.row_unit) / QUANTIZATION_STEP,
                counts,
            ],
            np.int64,
        )


class _Split(NamedTuple):
    """A node's best split. ``below[statistic, feature, bin]`` is the node's cumulative histogram."""

    gain: float
    slot: int
    last_left_bin: int
    below: np.ndarray


class _TreeBuilder:
    """Builds one tree incrementally. A right child's ID is always the left child's ID plus one.

    With ``num_leaves`` set, a split may later be displaced by a higher-gain split found deeper in the
    tree. Its node is then dropped from ``chosen`` and pruned back to a leaf in ``finish``.
    """

    def __init__(self, plan: Boosting, number: int, feature_count: int) -> None:
        self.plan, self.number = plan, number
        sample_size = max(1, int(plan.colsample_bytree * feature_count))
        self.features = np.sort(
            np.random.default_rng([plan.seed, number]).permutation(feature_count)[
                :sample_size
            ]
        )
        self.nodes = _NEW_LEAF.copy()
        self.depths, self.totals = [0], []
        self.splits: dict[int, _Split] = {}
        self.chosen: list[int] = []
        self.wanted = [0]
        self.siblings = []
        self.parents = []

    def _is_large(
        self, hessian: np.ndarray | float, row_count: np.ndarray | float, leaves: int
    ) -> np.ndarray | bool:
        """Return whether the hessian sum and row count meet the minimums for the given number of ``leaves``."""
        return (hessian >= leaves * self.plan.min_child_weight) & (
            row_count >= leaves * self.plan.min_child_samples
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        node_weight = sums[CURVATURE if self.plan.second_order else ROWS]
        return np.square(self.plan.shrunk(sums[GRADIENT])) / (
            node_weight + (self.plan.reg_lambda + EPSILON)
        )

    def _note_splits(self, numbers: np.ndarray, cumulative_sums: np.ndarray) -> None:
        """Find the best split of each given node, and record it if its gain exceeds ``gamma``."""
        plan = self.plan
        if not plan.symmetric:
            (splittable,) = self._is_large(
                *cumulative_sums[CURVATURE:, :, 0, -1], leaves=2
            ).nonzero()
            numbers = numbers[splittable]
            cumulative_sums = gather(cumulative_sums, splittable, 1)
        left_sums = cumulative_sums.reshape(
            3, len(numbers), len(self.features) * plan.max_bins
        )
        right_sums = left_sums[..., -1:] - left_sums
        gains = (
            self._merit(left_sums)
            + self._merit(right_sums)
            - self._merit(left_sums[..., -1:])
        )
        if plan.symmetric:
            gains[:] = gains.sum(axis=0)
        else:
            gains *= self._is_large(
                *np.minimum(left_sums[CURVATURE:], right_sums[CURVATURE:]), leaves=1
            )
        best_splits = zip(
            numbers.tolist(),
            gains.max(axis=1).tolist(),
            gains.argmax(axis=1).tolist(),
            strict=True,
        )
        for position, (node, gain, cell) in enumerate(best_splits):
            if gain > plan.gamma + EPSILON:
                self.splits[node] = _Split(
                    gain, *divmod(cell, plan.max_bins), cumulative_sums[:, position]
                )

    def _best_first(self) -> list[int]:
        """Select the nodes to split, best-first by the gains known so far, within the ``num_leaves`` limit."""
        if self.plan.num_leaves is None or len(self.splits) < self.plan.num_leaves:
            return list(self.splits)
        chosen = []
        queue = [(0.0, 0)]
        left_children = Tree(*self.nodes).left.tolist()
        while len(chosen) + 1 < self.plan.num_leaves:
            chosen.append(heapq.heappop(queue)[1])
            left_child = left_children[chosen[-1]]
            for child in () if left_child == LEAF else (left_child, left_child + 1):
                if child in self.splits:
                    heapq.heappush(queue, (-self.splits[child].gain, child))
        return chosen

    def grow(self, cumulative_sums: np.ndarray) -> None:
        """Apply the best splits given the requested cumulative histograms, and select the next nodes to request.

        Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
        """
        if self.parents:
            cumulative_sums = np.concatenate(
                [
                    cumulative_sums,
                    np.array(self.parents).swapaxes(0, 1) - cumulative_sums,
                ],
                axis=1,
            )
        else:
            self.totals.append(cumulative_sums[:, 0, 0, -1].tolist())
        self._note_splits(np.array(self.wanted + self.siblings), cumulative_sums)
        self.chosen, left_children = self._best_first(), Tree(*self.nodes).left.tolist()
        leaves_to_split = [node for node in self.chosen if left_children[node] == LEAF]
        self.nodes = np.concatenate(
            [self.nodes, _NEW_LEAF.repeat(2 * len(leaves_to_split), axis=1)], axis=1
        )

        self.wanted, self.siblings, self.parents = [], [], []
        for node in leaves_to_split:
            _, feature_index, last_left_bin, sums = self.splits[node]
            left_child = len(self.depths)
            depth = self.depths[node] + 1
            self.nodes[:, node] = (
                self.features[feature_index],
                last_left_bin + 1,
                left_child,
                left_child + 1,
            )
            left_sums = sums[:, feature_index, last_left_bin].tolist()
            right_sums = [
                total - left_sum
                for total, left_sum in zip(self.totals[node], left_sums, strict=True)
            ]
            self.depths += depth, depth
            self.totals += left_sums, right_sums
            can_split = self._is_large(
                *left_sums[CURVATURE:], leaves=2
            ) or self._is_large(*right_sums[CURVATURE:], leaves=2)
            if depth != self.plan.max_depth and (can_split or self.plan.symmetric):
                self.wanted.append(left_child + (right_sums[ROWS] < left_sums[ROWS]))
                self.siblings.append(left_child + (right_sums[ROWS] >= left_sums[ROWS]))
                self.parents.append(sums)

    def probe(self) -> _HistogramRequest:
        """Return the histogram request for the next pass."""
        return _HistogramRequest(
            self.number, self.features, Tree(*self.nodes), self.wanted
        )

    def finish(self) -> Tree:
        """Build the final tree from the chosen splits, with Newton steps as leaf values and hessian sums as covers."""
        plan, unpruned = self.plan, Tree(*self.nodes)
        is_internal = np.zeros(len(self.totals), bool)
        is_internal[self.chosen] = True
        retained_nodes = np.sort(
            np.concatenate(
                [[0], unpruned.left[is_internal], unpruned.right[is_internal]]
            )
        )
        node_table = self.nodes[:, retained_nodes]
        node_table[2:] = retained_nodes.searchsorted(node_table[2:])
        (gradient, hessian, _), is_internal = (
            np.array(self.totals)[retained_nodes].T,
            is_internal[retained_nodes],
        )

        newton_steps = -plan.shrunk(gradient) / (hessian + (plan.reg_lambda + EPSILON))
        if plan.max_delta_step is not None:
            newton_steps = newton_steps.clip(-plan.max_delta_step, plan.max_delta_step)
        # Only an unsplit root or a leaf of a symmetric tree can fall below min_child_weight.
        # Its value is zero unless the L2 penalty makes up the difference.
        below_min_weight = hessian + plan.reg_lambda < plan.min_child_weight
        values = np.where(
            is_internal | below_min_weight, 0.0, plan.learning_rate * newton_steps
        )
        tree = Tree(
            *np.where(is_internal, node_table, _NEW_LEAF),
            values,
            np.maximum(hessian, EPSILON),
        )
        for node in (
            np.flatnonzero(is_internal)[::-1] if hessian.min() < EPSILON else ()
        ):
            tree.cover[node] = (
                tree.cover[tree.left[node]] + tree.cover[tree.right[node]]
            )
        return tree


def _fit_boosted_trees(
    plan: Boosting,
    weights: np.ndarray,
    class_totals: np.ndarray,
    blocks: DistributedBlocks,
) -> TreeEnsemble:
    binning = Binning.of(blocks, plan.max_bins)
    base_margin = math.log(class_totals[1] / class_totals[0])
    trees: list[Tree] = []
    pending_trees: dict[int, Tree] = {}
    with to_columnar_blocks(blocks, binning, light=True).states(
        partial(_MarginState.start, weights, base_margin)
    ) as margins:
        for tree_index in range(plan.n_estimators):
            builder = _TreeBuilder(plan, tree_index, len(binning.edges))
            while builder.wanted:
                compute_histograms = partial(
                    _MarginState.measure,
                    plan=plan,
                    trees=pending_trees,
                    probe=builder.probe(),
                )
                is_large = (
                    len(builder.wanted) * len(builder.features) * plan.max_bins
                    >= LARGE_HISTOGRAM_CELLS
                )
                histograms = margins.sum(
                    compute_histograms,
                    partial(
                        _MarginState.advance, trees=pending_trees, number=tree_index
                    ),
                    is_large,
                )
                builder.grow(histograms.cumsum(axis=-1) * _HISTOGRAM_SCALES)
                if margins.were_saved:
                    pending_trees = {}
            trees.append(builder.finish())
            pending_trees[tree_index] = trees[-1]._replace(cover=None)

    base_tree = Tree(
        *(
            np.array([value])
            for value in (LEAF, 0.0, LEAF, LEAF, base_margin, class_totals.sum())
        )
    )
    return TreeEnsemble((base_tree, *map(binning.restore, trees)))
