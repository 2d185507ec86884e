"""Training sets. For iterative learners, rows are hash-partitioned and packed into blocks of numpy arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, size

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN, LABEL_COLUMN
from txnrisk.functions.numbers import DEFAULT_SEED, seeded_hash
from txnrisk.models.passes import (
    BLOCK_ROWS,
    Block,
    DistributedBlocks,
    Result,
    LocalBlocks,
    SharedCache,
)
from txnrisk.operators.splitting import ClassCounts, StratifiedRandomOrder
from txnrisk.session import materialize, get_shared_folder, ship_package
from txnrisk.vectors import to_matrix

BLOCKS_PER_PARTITION = 8
ROWS_PER_BATCH = 1 << 12


def draw_uniform(row_hashes: np.ndarray, *seeds: int) -> np.ndarray:
    """Draw a seeded uniform value in [0, 1) for each row, independent of which block holds the row."""
    multiplier = np.random.SeedSequence(seeds).generate_state(1, np.uint64) | np.uint64(
        1
    )
    return ((row_hashes * multiplier) >> np.uint64(11)).view(np.int64) * 2.0**-53


def block_count(num_rows: int) -> int:
    """Return the number of blocks for ``num_rows`` rows. Ignores cluster size so that it cannot affect a model."""
    min_blocks = 2 ** max(1, math.ceil(math.log2(math.sqrt(num_rows) / 32)))
    return max(min_blocks, math.ceil(num_rows / BLOCK_ROWS))


def iter_batches(block: Block, batch_size: int = ROWS_PER_BATCH) -> Iterator[Block]:
    """Yield batches of up to ``batch_size`` rows, so that temporary arrays do not grow with the block size."""
    for start in range(0, len(block.labels), batch_size):
        yield Block(
            block.number, *(values[start : start + batch_size] for values in block[1:])
        )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows sorted by block into small chunks.

    Chunks are copied many times in transit, while a full block is copied only once.
    """
    for batch in batches:
        arrays = (
            batch["lot"].to_numpy(),
            batch[LABEL_COLUMN].to_numpy().astype(np.uint8),
            to_matrix(batch[FEATURES_COLUMN]),
        )
        block_ids, starts = np.unique(batch["number"].to_numpy(), return_index=True)
        for block_fields in zip(
            block_ids, *(np.split(array, starts[1:]) for array in arrays)
        ):
            for block_id, *chunk in iter_batches(Block(*block_fields)):
                yield pa.record_batch(
                    [[block_id], *([array.tobytes()] for array in chunk)],
                    list(Block._fields),
                )


def _deserialize_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    for block_id, chunks in groupby(pieces, itemgetter(0)):
        row_hashes, labels, features = buffers = bytearray(), bytearray(), bytearray()
        for chunk in chunks:
            for buffer, content in zip(buffers, chunk[1:], strict=True):
                buffer.extend(content)
        matrix = np.frombuffer(features).reshape(len(labels), -1)
        yield Block(
            block_id,
            np.frombuffer(row_hashes, np.uint64),
            np.frombuffer(labels, np.uint8),
            matrix,
        )


class TrainingSet(SharedCache):
    """Rows with a unique key, a label of 0 or 1 and a feature vector. Close it to release the cache."""

    def __init__(self, df: DataFrame) -> None:
        super().__init__()
        self.rows = df.select(KEY_COLUMN, LABEL_COLUMN, FEATURES_COLUMN)
        self.spark = df.sparkSession
        count_exprs = (count_if(col(LABEL_COLUMN) == label) for label in (0, 1))
        self.feature_count, *counts = df.agg(
            F.max(size(FEATURES_COLUMN)), *count_exprs
        ).first()
        self.counts = ClassCounts(*counts)

    def require_both_classes(self) -> None:
        """Raise unless the set contains both fraudulent and legitimate rows."""
        if not all(self.counts):
            raise ValueError(f"The training set lacks a class: {self.counts}")

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the row weight for each label. Balanced weights give each class half of the total."""
        self.require_both_classes()
        return (
            self.counts.total / (2.0 * np.array(self.counts))
            if balanced
            else np.ones(2)
        )

    def _packed(self, num_blocks: int) -> DataFrame:
        ship_package(self.spark)
        get_shared_folder(self.spark)
        num_cores = self.spark.sparkContext.defaultParallelism
        # The busiest core determines a pass's runtime, so give every core the same number of partitions.
        partitions_per_core = max(
            1,
            math.ceil(
                self.counts.total / (BLOCK_ROWS * BLOCKS_PER_PARTITION * num_cores)
            ),
        )
        num_partitions = min(num_blocks, num_cores * partitions_per_core)
        block_id = pmod(seeded_hash(0, "block", KEY_COLUMN), lit(num_blocks)).cast(
            "int"
        )
        return (
            self.rows.select(
                LABEL_COLUMN,
                FEATURES_COLUMN,
                seeded_hash(0, "lot", KEY_COLUMN).alias("lot"),
                block_id.alias("number"),
            )
            .repartitionById(num_partitions, "number")
            .sortWithinPartitions("number", "lot")
            .mapInArrow(
                _serialize_blocks,
                "number int, lots binary, labels binary, features binary",
            )
        )

    def _blocks(self) -> DistributedBlocks:
        return DistributedBlocks(
            self._packed(block_count(self.counts.total)).rdd.mapPartitions(
                _deserialize_blocks
            ),
            self.counts.total,
        )

    def run(self, fit: Callable[[DistributedBlocks], Result]) -> Result:
        """Call ``fit``, which makes distributed passes over the blocks of this set, and return its result."""
        return fit(self.once("blocks", self._blocks))


class TrainingSample(TrainingSet):
    """A bounded sample of a training set, for large hyperparameter searches. Each fit runs as a single task."""

    @classmethod
    def draw(
        cls, df: DataFrame, max_rows: int, seed: int = DEFAULT_SEED
    ) -> TrainingSample:
        """Draw a stratified random sample of at most ``max_rows`` rows."""
        random_order = StratifiedRandomOrder(df, seed, "training sample")
        (is_sampled,) = random_order.winners(
            random_order.counts.part(min(max_rows, random_order.counts.total))
        )
        return cls(materialize(df.filter(is_sampled).repartition(1)))

    def _block(self) -> RDD:
        return materialize(self._packed(1)).rdd.mapPartitions(_deserialize_blocks)

    def run(self, fit: Callable[[LocalBlocks], Result]) -> Result:
        """Call ``fit`` in a task that reads the sample from the shared folder, and return its result."""
        (result,) = (
            self.once("block", self._block)
            .map(lambda block: fit(LocalBlocks(block)))
            .collect()
        )
        return result
