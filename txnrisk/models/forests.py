"""Decision forests that split on Gini impurity, with all trees grown together level by level.

In each pass, every block emits class counts for the candidate splits of the open nodes that its rows reach.
A shuffle sums the counts by small node range and selects the best splits on the executors, so only those are collected.
Unlike MLlib's forest, this one supports random thresholds and balanced samples, and produces a node table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.base import Learner
from txnrisk.models.binning import (
    Binning,
    BalancedSampler,
    ColumnarBlock,
    to_columnar_blocks,
)
from txnrisk.models.passes import DistributedBlocks
from txnrisk.models.training import TrainingSet, draw_uniform
from txnrisk.models.trees import LEAF, MAX_NODES, Tree, TreeEnsemble
from txnrisk.operators.splitting import ClassCounts
from txnrisk.vectors import gather

TREES_PER_GROUP = 10
ROWS_PER_BATCH = 1 << 13
TOP_LEVELS = 5
MIN_TOP_LEVEL_ROWS = 1 << 14
MAX_COUNTS_PER_PASS = 1 << 24
COUNTS_PER_KEY = 1 << 16

# Each row's count in a bootstrap sample follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])


@dataclass(frozen=True)
class Forest(Learner):
    """Forest learner whose score is the leaf's weighted fraud rate, averaged over all trees.

    Each tree's ``sample`` is ``all`` rows, a ``bootstrap`` sample, or a ``balanced`` one drawn with
    replacement. Each node evaluates ``max_features`` random features: ``sqrt``, ``log2`` or ``all``. With
    ``random_cuts`` it evaluates one threshold drawn uniformly from each feature's range at that node (Geurts,
    Ernst and Wehenkel, 2006); otherwise it evaluates every bin edge.
    """

    n_estimators: int = 300
    max_depth: int = 12
    max_features: str = "sqrt"
    sample: str = "bootstrap"
    random_cuts: bool = False
    balanced: bool = True
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.sample not in ("all", "bootstrap", "balanced"):
            raise ValueError(f"Unknown sample {self.sample!r}")

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        weights = train.class_weights(self.balanced)
        return train.run(
            partial(_grow_forest, self, weights, train.counts, train.feature_count)
        )

    @property
    def bins_per_try(self) -> int:
        """Number of histogram bins per candidate feature."""
        return 2 if self.random_cuts else self.max_bins

    def tried_features(self, feature_count: int) -> int:
        """Return the number of candidate features sampled at each node."""
        counts = {
            "sqrt": math.isqrt(feature_count),
            "log2": int(math.log2(feature_count)),
            "all": feature_count,
        }
        return max(1, counts[self.max_features])


class _LevelSplits(NamedTuple):
    """The splits of one level, by slot. ``slots[2 * slot + goes_right]`` is the child's slot in the next level.

    Slots index the open nodes, with one extra sentinel slot for rows that have reached a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    slots: np.ndarray


class _Frontier(NamedTuple):
    """Tree group state sent to the blocks: the splits leading to its open nodes, and each node's split candidates."""

    trees: range
    levels: tuple[_LevelSplits, ...]
    features: np.ndarray
    cuts: np.ndarray | None = None


class _NodeRows(NamedTuple):
    """A block's rows at a tree group's open nodes, sorted by slot and class, with their sample counts in ``times``.

    ``sizes`` is the row count per slot and class, and ``values`` holds the rows' values for each candidate feature.
    """

    grove: tuple[Forest, range]
    depth: int
    rows: np.ndarray
    slot: np.ndarray
    times: np.ndarray
    sizes: np.ndarray
    values: list[np.ndarray]

    def reduce(self, operation: np.ufunc, values: np.ndarray, out: np.ndarray) -> None:
        """Aggregate per-row ``values`` by slot and class into ``out``, leaving empty groups unchanged."""
        non_empty = self.sizes > 0
        out[non_empty] = operation.reduceat(
            values, (self.sizes.cumsum() - self.sizes)[non_empty], dtype=out.dtype
        )


class _ForestBlock:
    """One forest's view of a block. Row-to-node assignments are cached on the block in case the next pass reuses it."""

    def __init__(self, plan: Forest, block: ColumnarBlock) -> None:
        self.plan, self.block = plan, block
        self.lots = block.lots
        self.labels = block.labels
        self.columns = block.columns
        self.quota = block.quota

    def _sample(self, tree_index: int) -> np.ndarray:
        """Return the number of times each row appears in a tree's sample."""
        if self.plan.sample == "balanced":
            return np.bincount(
                self.quota.draw(self.labels, True, self.plan.seed, tree_index),
                minlength=len(self.labels),
            )
        if self.plan.sample == "bootstrap":
            return (
                draw_uniform(self.lots, self.plan.seed, tree_index)
                >= _POISSON_CDF[:, None]
            ).sum(axis=0, dtype=np.uint8)
        return np.ones(len(self.labels), np.uint8)

    def _descend(
        self, rows: np.ndarray, slots: np.ndarray, levels: tuple[_LevelSplits, ...]
    ) -> np.ndarray:
        """Route rows through ``levels``, in batches small enough to fit in the CPU cache."""
        level_offsets = [level.feature * len(self.labels) for level in levels]
        final_slots = slots.copy()
        for start in range(0, len(rows), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            batch_slots = slots[batch]
            for level, offsets in zip(levels, level_offsets, strict=True):
                goes_right = gather(
                    self.columns, gather(offsets, batch_slots) + rows[batch]
                ) >= gather(level.cut, batch_slots)
                batch_slots = gather(
                    level.slots, batch_slots + batch_slots + goes_right
                )
            final_slots[batch] = batch_slots
        return final_slots

    def _below_crown(
        self, slot: int, levels: tuple[_LevelSplits, ...], final_slots: list[int]
    ) -> np.ndarray | np.uint8:
        """Route rows from ``slot`` through a few ``levels``, filling ``final_slots`` and returning each row's index in it.

        There are few nodes near the root, so evaluating each split on a whole column is cheaper than per-row lookups.
        """
        if not levels or slot == len(levels[0].cut) - 1:
            final_slots.append(levels[-1].slots[-1] if levels else slot)
            return np.uint8(len(final_slots) - 1)
        feature, threshold, slots = levels[0]
        left, right = (
            self._below_crown(child, levels[1:], final_slots)
            for child in slots[2 * slot : 2 * slot + 2].tolist()
        )
        positions = (self.columns[feature[slot]] >= threshold[slot]).view(np.uint8)
        positions *= left ^ right
        positions ^= left
        return positions

    def _from_root(
        self, tree_index: int, root: int, top_levels: tuple[_LevelSplits, ...]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one tree's sampled rows, their slots after ``top_levels``, and their sample counts."""
        sample_counts = self._sample(tree_index)
        final_slots = []
        positions = np.broadcast_to(
            self._below_crown(root, top_levels, final_slots), len(sample_counts)
        )
        if self.plan.sample == "all":
            return (
                np.arange(len(sample_counts)),
                gather(np.array(final_slots), positions),
                sample_counts,
            )
        rows = np.flatnonzero(sample_counts > 0)
        return (
            rows,
            gather(np.array(final_slots), gather(positions, rows)),
            gather(sample_counts, rows),
        )

    def _members(self, frontier: _Frontier) -> _NodeRows:
        row_count = len(self.labels)
        cached = self.block.last
        cache_key = (self.plan, frontier.trees)
        if (
            cached is None
            or cached.grove != cache_key
            or cached.depth > len(frontier.levels)
        ):
            # Balanced samples and small blocks have too few rows to benefit from whole-column comparisons.
            depth = (
                0
                if self.plan.sample == "balanced" or row_count < MIN_TOP_LEVEL_ROWS
                else TOP_LEVELS
            )
            samples = [
                self._from_root(tree_index, root, frontier.levels[:depth])
                for root, tree_index in enumerate(frontier.trees)
            ]
            rows, slots, sample_counts = map(np.concatenate, zip(*samples, strict=True))
        elif cached.depth == len(frontier.levels):
            return cached
        else:
            depth, rows, slots, sample_counts = cached[1:5]

        slots = self._descend(rows, slots, frontier.levels[depth:])
        key_count = 2 * (frontier.features.shape[1] + 1)
        sort_keys = (slots + slots).astype(np.min_scalar_type(key_count)) + gather(
            self.labels, rows
        )
        sizes = np.bincount(sort_keys, minlength=key_count)[:-2]
        order = sort_keys.argsort(kind="stable")[: sizes.sum()]
        rows, node_sizes = gather(rows, order), sizes[::2] + sizes[1::2]
        feature_offsets = frontier.features.astype(np.intp) * row_count
        if len(feature_offsets) == len(self.columns):
            values = [
                gather(self.columns[feature], rows)
                for feature in frontier.features[:, 0]
            ]
        else:
            values = [
                gather(self.columns, offsets.repeat(node_sizes) + rows)
                for offsets in feature_offsets
            ]
        fields = (
            rows,
            np.arange(len(node_sizes)).repeat(node_sizes),
            gather(sample_counts, order),
            sizes,
            values,
        )
        self.block.last = _NodeRows(cache_key, len(frontier.levels), *fields)
        return self.block.last

    def occupied(self, frontier: _Frontier) -> np.ndarray:
        """Return a mask of the open nodes that have rows in this block."""
        return self._members(frontier).sizes.reshape(-1, 2).any(axis=1)

    def ranges(self, frontier: _Frontier) -> np.ndarray:
        """Return the feature values' ``(-min, max)`` by candidate feature and open node."""
        node_rows = self._members(frontier)
        high = np.full(
            (len(node_rows.values), len(node_rows.sizes)), -np.inf, self.columns.dtype
        )
        low = -high
        for candidate, values in enumerate(node_rows.values):
            node_rows.reduce(np.minimum, values, low[candidate])
            node_rows.reduce(np.maximum, values, high[candidate])
        ranges = np.stack([-low, high], axis=-1)
        return np.maximum(ranges[:, ::2], ranges[:, 1::2])

    def counts(self, frontier: _Frontier) -> np.ndarray:
        """Count sampled rows by candidate feature, open node, class and bin."""
        node_rows = self._members(frontier)
        bin_count = self.plan.bins_per_try
        counts = np.zeros(
            (len(node_rows.values), len(node_rows.sizes), bin_count), np.uint32
        )
        if frontier.cuts is None:
            offsets = np.arange(0, counts[0].size, bin_count).repeat(node_rows.sizes)
            sample_counts = node_rows.times.astype(float)
            for candidate, values in enumerate(node_rows.values):
                counts[candidate] = np.bincount(
                    offsets + values, sample_counts, counts[0].size
                ).reshape(-1, bin_count)
        else:
            node_rows.reduce(np.add, node_rows.times, counts[0, :, 0])
            for candidate, (values, thresholds) in enumerate(
                zip(node_rows.values, frontier.cuts.repeat(2, axis=1))
            ):
                node_rows.reduce(
                    np.add,
                    node_rows.times * (values >= thresholds.repeat(node_rows.sizes)),
                    counts[candidate, :, 1],
                )
            counts[..., 0] = counts[0, :, 0] - counts[..., 1]
        return counts.astype(np.min_scalar_type(counts.max())).reshape(
            *frontier.features.shape, 2, bin_count
        )


class _Splits(NamedTuple):
    """Each open node's best split: candidate index, first right bin, validity, and both children's class counts."""

    attempt: np.ndarray
    bin_no: np.ndarray
    allowed: np.ndarray
    sides: np.ndarray


def _find_best_splits(plan: Forest, weights: np.ndarray, counts: np.ndarray) -> _Splits:
    cumulative = counts.cumsum(axis=-1, dtype=np.float64).transpose(2, 1, 0, 3)
    child_counts = np.array(
        [cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]]
    ).reshape(2, 2, counts.shape[1], -1)
    non_frauds = child_counts[:, 0]
    frauds = child_counts[:, 1]
    impurity = (
        non_frauds * frauds / (weights[0] * non_frauds + weights[1] * frauds + 1e-300)
    ).sum(axis=0)
    impurity[(non_frauds + frauds).min(axis=0) < plan.min_samples_leaf] = np.inf
    nodes = np.arange(len(impurity))
    best = impurity.argmin(axis=1)
    candidate, last_left_bin = np.divmod(best, counts.shape[-1] - 1)
    is_valid = np.isfinite(impurity[nodes, best])
    return _Splits(
        candidate,
        last_left_bin + 1,
        is_valid,
        child_counts[:, :, nodes, best].transpose(2, 0, 1),
    )


class _TreeGroup:
    """A small group of trees whose nodes are stored together, level by level, in creation order."""

    def __init__(self, plan: Forest, trees: range, feature_count: int) -> None:
        self.plan = plan
        self.trees = trees
        self.feature_count = feature_count
        self.random = np.random.default_rng([plan.seed, trees.start])
        self.owner = np.arange(len(trees))
        self.open = np.arange(len(trees))
        self.class_rows = np.zeros((len(trees), 2))
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.frontier = _Frontier(trees, (), self._draw_features())

    def _draw_features(self) -> np.ndarray:
        candidate_count = self.plan.tried_features(self.feature_count)
        # When every feature is a candidate, the order only breaks ties, so all nodes share one permutation.
        sort_keys = self.random.random(
            (
                1 if candidate_count == self.feature_count else len(self.open),
                self.feature_count,
            )
        )
        return np.broadcast_to(
            sort_keys.argsort(axis=1)[:, :candidate_count].T,
            (candidate_count, len(self.open)),
        ).astype(np.int16, order="C")

    def draw_cuts(self, ranges: np.ndarray) -> None:
        """Sample one threshold per candidate feature from its ``(min, max]`` range at each node."""
        low, high = -ranges[..., 0], ranges[..., 1]
        thresholds = low + self.random.random(low.shape) * (
            high.astype(np.float64) - low
        )
        self.frontier = self.frontier._replace(
            cuts=np.maximum(thresholds.astype(low.dtype), np.nextafter(low, high))
        )

    def split(self, best_splits: _Splits) -> None:
        """Apply the chosen splits, and advance the frontier to the children that can be split further."""
        plan = self.plan
        frontier = self.frontier
        slots = np.arange(len(self.open))
        feature = frontier.features[best_splits.attempt, slots].astype(np.intp)
        threshold = (
            best_splits.bin_no.astype(np.uint8)
            if frontier.cuts is None
            else frontier.cuts[best_splits.attempt, slots]
        )
        self.class_rows[self.open] = best_splits.sides.sum(axis=1)
        parents = self.open[best_splits.allowed]
        child_counts = best_splits.sides[best_splits.allowed].reshape(-1, 2)
        self.splits.append(
            (parents, feature[best_splits.allowed], threshold[best_splits.allowed])
        )

        has_min_samples = child_counts.sum(axis=1) >= max(
            plan.min_samples_split, 2 * plan.min_samples_leaf
        )
        splittable = np.flatnonzero(
            has_min_samples
            & child_counts.all(axis=1)
            & (len(self.splits) < plan.max_depth)
        )
        next_slots = np.full(2 * len(slots) + 2, len(splittable))
        next_slots[np.flatnonzero(best_splits.allowed.repeat(2))[splittable]] = (
            np.arange(len(splittable))
        )
        self.open = len(self.owner) + splittable
        self.owner = np.concatenate([self.owner, self.owner[parents].repeat(2)])
        self.class_rows = np.concatenate([self.class_rows, child_counts])
        level = _LevelSplits(
            np.pad(feature, (0, 1)), np.pad(threshold, (0, 1)), next_slots
        )
        self.frontier = _Frontier(
            self.trees, (*frontier.levels, level), self._draw_features()
        )

    def harvest(self, weights: np.ndarray) -> Iterator[Tree]:
        """Yield the group's fitted trees."""
        parents, features, thresholds = map(
            np.concatenate, zip(*self.splits, strict=True)
        )
        feature, left = np.full((2, len(self.owner)), LEAF, np.int32)
        threshold = np.zeros(len(self.owner))
        feature[parents], threshold[parents], left[parents] = (
            features,
            thresholds,
            len(self.trees) + 2 * np.arange(len(parents)),
        )
        cover = self.class_rows @ weights
        value = np.where(
            feature == LEAF,
            np.minimum(self.class_rows[:, 1] * weights[1] / (cover + 1e-300), 1.0),
            0.0,
        )
        for tree_index in range(len(self.trees)):
            nodes = np.flatnonzero(self.owner == tree_index)
            left_children = np.where(
                feature[nodes] == LEAF, LEAF, nodes.searchsorted(left[nodes])
            ).astype(np.int32)
            right_children = np.where(left_children == LEAF, LEAF, left_children + 1)
            yield Tree(
                feature[nodes],
                threshold[nodes],
                left_children,
                right_children,
                value[nodes],
                cover[nodes],
            )


class _SparseNodeStats(NamedTuple):
    """A statistic by candidate feature and node, stored only for the non-empty ``nodes`` of a range."""

    nodes: np.ndarray
    values: np.ndarray

    def widened(self, node_mask: np.ndarray, fill_value: float) -> np.ndarray:
        """Return the values expanded to ``node_mask``, using ``fill_value`` for missing nodes."""
        if np.array_equal(node_mask, self.nodes):
            return self.values
        values = np.full(
            (len(self.values), node_mask.sum(), *self.values.shape[2:]),
            fill_value,
            self.values.dtype,
        )
        values[:, self.nodes[node_mask]] = self.values
        return values


def _add_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add counts using the smallest safe dtype, since a task holds the counts of all open nodes in memory."""
    upper_bound = int(left.max(initial=0)) + int(right.max(initial=0))
    return np.add(left, right, dtype=np.min_scalar_type(upper_bound))


def _aggregate_by_node_range(
    blocks: DistributedBlocks,
    groups: list[_TreeGroup],
    compute_stats: Callable,
    merge: Callable,
    zero_value: float,
    end: Callable,
) -> list[list]:
    """Aggregate ``compute_stats`` over all blocks in one pass.

    Return one list per tree group, with ``end`` applied to the aggregate of each range of its open nodes.
    """
    plan = groups[0].plan
    frontiers = [group.frontier for group in groups]
    nodes_per_key = max(
        1, COUNTS_PER_KEY // (len(frontiers[0].features) * 2 * plan.bins_per_try)
    )
    starts_by_group = [range(0, len(group.open), nodes_per_key) for group in groups]
    *key_offsets, key_count = accumulate(map(len, starts_by_group), initial=0)

    def emit_partial_stats(
        block: ColumnarBlock,
    ) -> Iterator[tuple[int, _SparseNodeStats]]:
        forest_block = _ForestBlock(plan, block)
        for frontier, key_offset, starts in zip(
            frontiers, key_offsets, starts_by_group, strict=True
        ):
            values = compute_stats(forest_block, frontier)
            non_empty = forest_block.occupied(frontier)
            for key, start in enumerate(starts, key_offset):
                node_mask = non_empty[start : start + nodes_per_key]
                yield key, _SparseNodeStats(
                    node_mask,
                    values[:, start : start + nodes_per_key].compress(
                        node_mask, axis=1
                    ),
                )

    def merge_stats(
        left: _SparseNodeStats, right: _SparseNodeStats
    ) -> _SparseNodeStats:
        node_mask = left.nodes | right.nodes
        return _SparseNodeStats(
            node_mask,
            merge(
                left.widened(node_mask, zero_value),
                right.widened(node_mask, zero_value),
            ),
        )

    results = blocks.reduce_by_key(
        emit_partial_stats,
        key_count,
        merge_stats,
        lambda stats: end(stats.widened(np.ones_like(stats.nodes), zero_value)),
    )
    return [
        [results[key_offset + i] for i in range(len(starts))]
        for key_offset, starts in zip(key_offsets, starts_by_group, strict=True)
    ]


def _grow_level(
    plan: Forest,
    weights: np.ndarray,
    blocks: DistributedBlocks,
    groups: list[_TreeGroup],
) -> None:
    """Add one level to all ``groups`` in one pass. Random thresholds need an extra pass first for feature ranges."""
    if plan.random_cuts:
        ranges = _aggregate_by_node_range(
            blocks, groups, _ForestBlock.ranges, np.maximum, -np.inf, np.asarray
        )
        for group, chunks in zip(groups, ranges, strict=True):
            group.draw_cuts(np.concatenate(chunks, axis=1))
    best_splits = _aggregate_by_node_range(
        blocks,
        groups,
        _ForestBlock.counts,
        _add_counts,
        0,
        partial(_find_best_splits, plan, weights),
    )
    for group, chunks in zip(groups, best_splits, strict=True):
        group.split(_Splits(*map(np.concatenate, zip(*chunks, strict=True))))


def _grow_forest(
    plan: Forest,
    weights: np.ndarray,
    counts: ClassCounts,
    feature_count: int,
    blocks: DistributedBlocks,
) -> TreeEnsemble:
    binning = None if plan.random_cuts else Binning.of(blocks, plan.max_bins)
    sampler = (
        BalancedSampler.balanced(blocks, counts) if plan.sample == "balanced" else None
    )
    columnar_blocks = to_columnar_blocks(blocks, binning, sampler)
    tree_indices = range(plan.n_estimators)
    groups = [
        _TreeGroup(plan, tree_indices[start : start + TREES_PER_GROUP], feature_count)
        for start in tree_indices[::TREES_PER_GROUP]
    ]
    while active_groups := [group for group in groups if len(group.open)]:
        # Each job processes as many groups as fit in task memory. On a sample, groups are completed one at a time.
        counts_needed = np.cumsum(
            [
                group.frontier.features.size * 2 * plan.bins_per_try
                for group in active_groups
            ]
        )
        groups_per_pass = (
            np.count_nonzero(counts_needed <= MAX_COUNTS_PER_PASS)
            if columnar_blocks.passes_are_jobs
            else 1
        )
        _grow_level(
            plan, weights, columnar_blocks, active_groups[: max(groups_per_pass, 1)]
        )
        if sum(len(group.owner) for group in groups) > MAX_NODES:
            raise ValueError(
                f"The forest outgrew {MAX_NODES} nodes; lower its depth or raise min_samples_leaf"
            )
    trees = (tree for group in groups for tree in group.harvest(weights))
    return TreeEnsemble(
        tuple(map(binning.restore, trees) if binning else trees), link="mean"
    )
