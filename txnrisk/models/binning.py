"""Feature binning for histogram-based split finding in tree learners."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

from txnrisk.models.passes import Block, DistributedBlocks
from txnrisk.models.training import ROWS_PER_BATCH, block_count
from txnrisk.models.trees import LEAF, Tree
from txnrisk.operators.splitting import ClassCounts

MAX_BINS = 255


def to_float32(values: np.ndarray) -> np.ndarray:
    """Return a float32 copy of ``values``, clipped to avoid overflow."""
    return values.clip(-1e38, 1e38, out=np.empty(values.shape, np.float32))


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges per feature. A value's bin index is the number of edges at or below it."""

    edges: np.ndarray

    @classmethod
    def of(cls, blocks: DistributedBlocks, num_bins: int) -> Binning:
        """Return the result of ``fit``, cached for all learners that use these blocks."""
        return blocks.once(("binning", num_bins), lambda: cls.fit(blocks, num_bins))

    @classmethod
    def fit(cls, blocks: DistributedBlocks, num_bins: int) -> Binning:
        """Place half of the edges at each class's quantiles, so the rare fraud class also gets fine-grained bins.

        Blocks are random partitions of the data, so the weighted mean of their quantiles estimates the global quantiles.
        """
        if not 3 <= num_bins <= MAX_BINS:
            raise ValueError(f"The number of bins must lie between 3 and {MAX_BINS}")
        edge_counts = ((num_bins - 1) // 2, num_bins // 2)

        def compute_quantile_sums(block: Block) -> list:
            sums = []
            for label, num_edges in enumerate(edge_counts):
                row_indices = np.flatnonzero(block.labels == label)
                ranks = (
                    np.arange(1, num_edges + 1) * len(row_indices) // (num_edges + 1)
                )
                block_quantiles = np.zeros((num_edges, block.features.shape[1]))
                for feature, values in enumerate(
                    block.features.T if len(row_indices) else ()
                ):
                    block_quantiles[:, feature] = np.sort(values[row_indices])[ranks]
                sums.append((len(row_indices) * block_quantiles, len(row_indices)))
            return sums

        quantiles = np.vstack(
            [total / num_rows for total, num_rows in blocks.sum(compute_quantile_sums)]
        )
        # Place each edge just above its quantile so equal values share a bin despite rounding error.
        edges = np.nextafter(to_float32(quantiles), np.float32(np.inf))
        return cls(np.sort(edges.T.astype(np.float64), axis=1))

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return one array of bin indices per feature."""
        bins = np.empty(features.T.shape, np.uint8)
        # Counting the edges above each value is branchless and faster than a binary search.
        for start in range(0, len(features), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            for feature_bins, edges, values in zip(
                bins, self.edges, np.ascontiguousarray(features[batch].T), strict=True
            ):
                feature_bins[batch] = len(edges) - (values < edges[:, None]).view(
                    np.uint8
                ).sum(axis=0, dtype=np.uint8)
        return bins

    def restore(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to feature values."""
        is_internal = tree.feature != LEAF
        return tree._replace(
            cut=np.where(
                is_internal, self.edges[tree.feature, tree.cut.astype(int) - 1], 0.0
            )
        )


class BalancedSampler(NamedTuple):
    """Draws a stratified sample with exactly ``size`` rows per class, with each block sampling its own quota.

    ``starts[block]`` holds the cumulative row count per class over all preceding blocks; a final entry holds the totals.
    """

    starts: np.ndarray
    size: int

    @classmethod
    def balanced(
        cls, blocks: DistributedBlocks, counts: ClassCounts
    ) -> BalancedSampler:
        """Create a sampler whose per-class sample size is the size of the minority class."""

        def count_by_class(block: Block) -> list:
            return [(block.number, np.bincount(block.labels, minlength=2))]

        sizes = np.zeros((block_count(counts.total) + 1, 2), np.int64)
        for number, class_counts in blocks.reduce_by_key(
            count_by_class, len(sizes)
        ).items():
            sizes[number + 1] = class_counts
        return cls(sizes.cumsum(axis=0), min(counts))

    def for_block(self, number: int) -> BalancedSampler:
        """Return a sampler for one block, holding only its start and end offsets and the totals."""
        return BalancedSampler(self.starts[[number, number + 1, -1]], self.size)

    def draw(self, labels: np.ndarray, replace: bool, *seeds: int) -> np.ndarray:
        """Return this block's row indices for the sample determined by ``seeds``.

        All blocks round their quotas with the same random offset, so the quotas sum exactly to ``size`` and every
        row in a class has the same selection probability.
        """
        offset_rng = np.random.default_rng(seeds)
        sample_rng = np.random.default_rng([*seeds, 1 + self.starts[0].sum()])
        sampled_indices = []
        for label, (start, end, total) in enumerate(self.starts.T.tolist()):
            offset = int(offset_rng.integers(total))
            quota = (self.size * end + offset) // total - (
                self.size * start + offset
            ) // total
            sampled_indices.append(
                sample_rng.choice(np.flatnonzero(labels == label), quota, replace)
            )
        return np.sort(np.concatenate(sampled_indices))


@dataclass
class ColumnarBlock:
    """A block stored as one array per feature. A learner may cache state in ``last`` for its next pass over this instance."""

    lots: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    quota: BalancedSampler | None
    last: Any = None


def to_columnar_blocks(
    blocks: DistributedBlocks,
    binning: Binning | None,
    sampler: BalancedSampler | None = None,
    light: bool = False,
) -> DistributedBlocks:
    """Convert each block to a ``ColumnarBlock`` of bin indices (values if no ``binning``), cached for all tree learners."""

    def convert(block: Block) -> ColumnarBlock:
        columns = (
            binning.apply(block.features) if binning else to_float32(block.features.T)
        )
        return ColumnarBlock(
            block.lots,
            block.labels,
            columns,
            sampler and sampler.for_block(block.number),
        )

    return blocks.derive(
        ("columns", binning and binning.edges.shape),
        convert,
        fuse=sampler is None,
        light=light,
    )
