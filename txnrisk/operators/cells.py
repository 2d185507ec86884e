"""Partition feature space into cells of similar size and determine which cells a search must scan.

The cells are the leaves of a k-means tree (Fukunaga and Narendra, 1975) that is fitted level by level on
a sample. The sample only determines the cell boundaries: every row is assigned to a cell, and results
do not depend on the sample unless approximate search is enabled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN
from txnrisk.functions.numbers import seeded_uniform
from txnrisk.operators.relational import top_n_per_group
from txnrisk.session import broadcast_state
from txnrisk.vectors import to_matrix, to_vectors

MAX_CELLS = 1 << 19
FAN_OUT = 64
SAMPLE_ROWS_PER_CELL = 128
KMEANS_STEPS = 12
POINTS_PER_BATCH = 1 << 12
SUBCELL_ROWS = 256
SAMPLE_ROWS_PER_SUBCELL = 48
DISTANCES_PER_BATCH = 1 << 15
SUBCELLS_PER_BATCH = 16
MAX_QUERY_GROUP_SIZE = 128

# Bounds are relaxed by this fraction of the distances involved, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6


def _squared_distances(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance from every point to every centre, and a rounding error bound for each."""
    origin = np.median(centres, axis=0)
    points = points - origin
    centres = centres - origin
    norms = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return norms - 2 * points @ centres.T, _ROUNDING_TOLERANCE * norms


@dataclass
class CellTree:
    """A k-means tree. A node's children have centres ``centres[node]`` and consecutive IDs from ``first_child[node]``."""

    centres: dict[int, np.ndarray] = field(default_factory=dict)
    first_child: dict[int, int] = field(default_factory=dict)
    size: int = 1

    def divide(self, node: int, centres: np.ndarray) -> None:
        """Split a leaf into one child per centre."""
        self.centres[node], self.first_child[node] = centres, self.size
        self.size += len(centres)

    def home(self, points: np.ndarray, node: int = 0) -> np.ndarray:
        """Return each point's cell: the leaf reached by following the nearest centre at every level."""
        if node not in self.centres or not len(points):
            return np.full(len(points), node, np.int32)
        nearest = _squared_distances(points, self.centres[node])[0].argmin(axis=1)
        cells = (self.first_child[node] + nearest).astype(np.int32)
        for child in self.centres.keys() & np.unique(cells).tolist():
            in_child = cells == child
            cells[in_child] = self.home(points[in_child], child)
        return cells

    def within(
        self,
        points: np.ndarray,
        reach: np.ndarray,
        nodes: Container[int],
        node: int = 0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search radius (``reach``) may overlap it.

        The distance to another child is at least the distance to the hyperplane halfway between that child's
        centre and the point's nearest centre. Only the given ``nodes`` are traversed.
        """
        if node not in self.centres:
            yield node, np.arange(len(points))
            return
        centres = self.centres[node]
        sq_distances, error = _squared_distances(points, centres)
        nearest = sq_distances.argmin(axis=1)
        all_indices = np.arange(len(points))
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[nearest]
        excess = (sq_distances - error) - (sq_distances + error)[all_indices, nearest][
            :, None
        ]
        out_of_range = excess > 2 * centre_distances * reach[:, None] * (
            1 + _ROUNDING_TOLERANCE
        )
        for child, is_pruned in enumerate(out_of_range.T, self.first_child[node]):
            if child in nodes and len(indices := np.flatnonzero(~is_pruned)):
                if child in self.centres:
                    for cell, matches in self.within(
                        points[indices], reach[indices], nodes, child
                    ):
                        yield cell, indices[matches]
                else:
                    yield child, indices

    def visits(
        self, points: np.ndarray, reach: np.ndarray, nodes: Container[int] | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Run ``within`` on batches of points. The same cell may be yielded more than once."""
        nodes = range(self.size) if nodes is None else nodes
        for start in range(0, len(points), POINTS_PER_BATCH):
            batch = slice(start, start + POINTS_PER_BATCH)
            yield from (
                (cell, start + indices)
                for cell, indices in self.within(points[batch], reach[batch], nodes)
            )

    def visitors(
        self, points: np.ndarray, reach: np.ndarray, cells: list[int]
    ) -> dict[int, np.ndarray]:
        """Return the result of ``within`` for the given ``cells`` only, omitting those with no points in range."""
        nodes = set(cells)
        indices_by_cell = defaultdict(list)
        for node, first_child in reversed(self.first_child.items()):
            if not nodes.isdisjoint(
                range(first_child, first_child + len(self.centres[node]))
            ):
                nodes.add(node)
        for cell, indices in self.visits(points, reach, nodes):
            indices_by_cell[cell].append(indices)
        return {
            cell: np.concatenate(batches) for cell, batches in indices_by_cell.items()
        }


def assign_cell(tree: Broadcast) -> Column:
    """Return a column with the cell ID of each row's ``features``."""
    if not tree.value.centres:
        return lit(0)

    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.value.home(to_matrix(vectors)))

    return arrow_udf(locate, "int")(FEATURES_COLUMN)


def fit_kmeans(
    points: np.ndarray, k: int, steps: int = KMEANS_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` k-means centres, initialized from the first points, and each point's cluster index."""
    centres = np.unique(points[: max(1, k)], axis=0)
    for _ in range(steps):
        nearest = np.unique(
            _squared_distances(points, centres)[0].argmin(axis=1), return_inverse=True
        )[1]
        centres = np.array(
            [
                points[nearest == cluster].mean(axis=0)
                for cluster in range(nearest.max() + 1)
            ]
        )
    return centres, nearest


def assign_query_groups(points: np.ndarray) -> np.ndarray:
    """Assign nearby points to small query groups. Returns, for each point, the index of its group's first member.

    Groups are bisected along their principal axis until they are small enough, even if all their points are equal.
    """
    group_ids = np.empty(len(points), np.intp)
    pending = [np.arange(len(points))]
    while pending:
        members = pending.pop()
        if len(members) <= MAX_QUERY_GROUP_SIZE:
            group_ids[members] = members[:1]
            continue
        offsets = points[members]
        offsets -= offsets.mean(axis=0)
        projections = offsets @ offsets[0]
        for _ in range(4):
            projections = offsets @ (np.sign(projections) @ offsets)
        pending += np.array_split(members[projections.argsort()], 2)
    return group_ids


class Subcells(NamedTuple):
    """The subdivisions of a cell. A row belongs to the subcell with the nearest centre.

    If a point is at distance ``d`` from some centre, every row within ``r`` of the point has its own centre
    within ``d + 2 * r`` of the point.
    """

    centres: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray) -> Subcells:
        """Fit subcells of about ``SUBCELL_ROWS`` points each."""
        num_subcells = max(1, len(points) // SUBCELL_ROWS)
        sample = np.random.default_rng(0).permutation(len(points))[
            : num_subcells * SAMPLE_ROWS_PER_SUBCELL
        ]
        return cls(fit_kmeans(points[sample], num_subcells, steps=5)[0])

    def _distances(
        self, points: np.ndarray, tolerance: float
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield squared distances from each batch of points to all centres, adjusted by ``tolerance`` for rounding."""
        origin = np.median(self.centres, axis=0)
        batch_size = 1 + DISTANCES_PER_BATCH // len(self.centres)
        centres = self.centres - origin
        right = np.vstack(
            [
                -2 * centres.T,
                np.ones(len(centres)),
                (1 + tolerance) * (centres**2).sum(axis=1),
            ]
        )
        for start in range(0, len(points), batch_size):
            batch = points[start : start + batch_size] - origin
            left = np.column_stack(
                [
                    batch,
                    (1 + tolerance) * np.einsum("ij,ij->i", batch, batch),
                    np.ones(len(batch)),
                ]
            )
            yield slice(start, start + batch_size), left @ right

    def home(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's subcell and an upper bound on its distance to that subcell's centre."""
        subcells = np.empty(len(points), np.intp)
        distances = np.empty(len(points))
        for batch, sq_distances in self._distances(points, _ROUNDING_TOLERANCE):
            subcells[batch], distances[batch] = sq_distances.argmin(axis=1), np.sqrt(
                sq_distances.min(axis=1)
            )
        return subcells, distances

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a (subcell, point) mask of the centres that may be within each point's ``radius``."""
        is_near = np.empty((len(self.centres), len(points)), bool)
        limits = (radius * (1 + 10 * _ROUNDING_TOLERANCE)) ** 2
        for batch, sq_distances in self._distances(points, -10 * _ROUNDING_TOLERANCE):
            is_near[:, batch] = ~(sq_distances > limits[batch, None]).T
        return is_near

    def reached(
        self,
        rows: np.ndarray,
        starts: list[int],
        points: np.ndarray,
        group_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return a (subcell, point) mask of the subcells that may have a row within each point's distance bound.

        ``starts`` holds each subcell's offset into ``rows``. A query group is a run of equal ``group_ids``.

        Two points are at least as far apart as their projections onto any line. Here the line runs from the subcell's
        centre to the query group's mean, so the maximum row projection is computed only once per group.
        The quality of the grouping affects only how much is pruned.
        """
        origin = np.median(self.centres, axis=0)
        centres = self.centres - origin
        rows = rows - origin
        points = points - origin
        group_starts = np.flatnonzero(np.append(True, group_ids[1:] != group_ids[:-1]))
        group_sizes = np.diff(group_starts, append=len(points))
        group_means = np.add.reduceat(points, group_starts) / group_sizes[:, None]
        lengths = np.sqrt(np.add(*_squared_distances(group_means, centres))) * (
            1 + _ROUNDING_TOLERANCE
        )
        mean_dots = np.einsum(
            "ij,ij->i", points, group_means.repeat(group_sizes, axis=0)
        ) - _rounding_error_bound(points)
        mean_dots -= _rounding_error_bound(group_means).repeat(group_sizes)

        is_candidate = np.empty((len(centres), len(points)), bool)
        for subcell, (start, end) in enumerate(pairwise([*starts, len(rows)])):
            if subcell % SUBCELLS_PER_BATCH == 0:
                batch_centres = centres[subcell : subcell + SUBCELLS_PER_BATCH]
                centre_dots = batch_centres @ points.T
                centre_dots += _rounding_error_bound(batch_centres)[:, None]
            members = rows[start:end]
            max_projections = (
                members @ group_means.T
                + (_rounding_error_bound(members) - members @ centres[subcell])[:, None]
            ).max(axis=0)
            gaps = (
                mean_dots
                - centre_dots[subcell % SUBCELLS_PER_BATCH]
                - max_projections.repeat(group_sizes)
            )
            is_candidate[subcell] = ~(
                gaps > lengths[:, subcell].repeat(group_sizes) * bounds
            )
        return is_candidate


def _rounding_error_bound(points: np.ndarray) -> np.ndarray:
    """Return each point's contribution to the rounding error bound of a dot product with another point."""
    return _ROUNDING_TOLERANCE * np.einsum("ij,ij->i", points, points) + 1e-300


def _fit_child_centres(key: tuple, sample: pa.Table) -> pa.Table:
    """Fit the child centres of one node. The number of centres is proportional to the node's sample size."""
    points = to_matrix(sample.sort_by("sample_no")[FEATURES_COLUMN])
    centres, _ = fit_kmeans(points, round(len(points) / SAMPLE_ROWS_PER_CELL))
    return pa.table(
        {"cell": pa.repeat(key[0], len(centres)), "centre": to_vectors(centres)}
    )


def fit_cells(df: DataFrame, row_count: int, cell_rows: int) -> CellTree:
    """Fit a tree with about ``cell_rows`` rows per cell, or more if the cell count is capped at ``MAX_CELLS``."""
    tree = CellTree()
    num_cells = min(MAX_CELLS, row_count / cell_rows)
    num_levels = math.ceil(math.log(num_cells, FAN_OUT)) if num_cells >= 2 else 0
    random_value = seeded_uniform(0, "cells", KEY_COLUMN)
    for level in range(1, num_levels + 1):
        sample = df.filter(
            random_value
            < SAMPLE_ROWS_PER_CELL * num_cells ** (level / num_levels) / row_count
        )
        sample = sample.withColumn(
            "cell", assign_cell(broadcast_state(df.sparkSession, tree))
        )
        capped_df = top_n_per_group(
            sample,
            ["cell"],
            [random_value, KEY_COLUMN],
            4 * FAN_OUT * SAMPLE_ROWS_PER_CELL,
            "sample_no",
        )
        centre_table = (
            capped_df.groupBy("cell")
            .applyInArrow(_fit_child_centres, "cell int, centre array<double>")
            .toArrow()
        )
        centre_table = centre_table.sort_by("cell")
        nodes, starts = np.unique(centre_table["cell"].to_numpy(), return_index=True)
        for node, centres in zip(
            nodes.tolist(), np.split(to_matrix(centre_table["centre"]), starts[1:])
        ):
            if len(centres) > 1:
                tree.divide(node, centres)
    return tree
