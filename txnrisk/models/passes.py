"""Aggregation passes over the blocks of a training set, for iterative learners.

A pass computes a statistic per block and sums the results with a tree reduction, as MLlib does. Concurrent fits
share passes: requests made on the same blocks at about the same time are batched into one Spark job, so the job
count scales with the longest fit rather than the sum of all fits. The blocks are stored in an RDD because planning
a DataFrame query for each pass takes longer than the pass itself on all but very large inputs.
"""

from __future__ import annotations

import gc
import itertools
import math
import threading
import time
import zlib
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any, NamedTuple, Self, TypeVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer

BLOCK_ROWS = 1 << 16
LIGHT_PASS_ROWS = 1 << 14
REDUCE_FAN_IN = 32
SHUFFLE_FAN_IN = 256
PASSES_PER_CHECKPOINT = 48
PASSES_PER_REFRESH = 16
MIN_TASK_ROWS_TO_REFRESH = 1 << 19
MIN_ROWS_TO_MERGE_IN_TASKS = 1 << 21

Result = TypeVar("Result")


class Block(NamedTuple):
    """A random subset of the training set. ``lots`` holds 64 pseudo-random bits per row, used for sampling."""

    number: int
    lots: np.ndarray
    labels: np.ndarray
    features: np.ndarray


def add(left: Any, right: Any) -> Any:
    """Add two statistics: numbers, arrays, or equal-length lists or tuples of them. Integers stay integers."""
    if isinstance(left, (list, tuple)):
        return [add(*pair) for pair in zip(left, right, strict=True)]
    return np.add(left, right, dtype=np.result_type(left, right, np.int64))


class SharedCache:
    """A thread-safe cache of derived values shared by concurrent fits. Exiting the context releases them."""

    def __init__(self) -> None:
        self._derived: dict[Hashable, Any] = {}
        self._derived_locks: dict[Hashable, threading.Lock] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *details: object) -> None:
        for value in list(self._derived.values()):
            if isinstance(value, AbstractContextManager):
                value.__exit__(*details)

    def once(self, key: Hashable, factory: Callable[[], Result]) -> Result:
        """Return the result of ``factory``, computed once per ``key`` across all learners and threads."""
        with self._derived_locks.setdefault(key, threading.Lock()):
            if key not in self._derived:
                self._derived[key] = factory()
            return self._derived[key]


class _RequestBatcher:
    """Batches requests from several threads into one call to ``run_batch``, which returns one result per request."""

    def __init__(self, run_batch: Callable[[list], list]) -> None:
        self._run = run_batch
        self._changed = threading.Condition()
        self._waiting: list[tuple[Any, Future]] = []
        self._is_running = False
        self._expected = 0
        self._patience = 0.0

    def __call__(self, request: Any) -> Any:
        future: Future = Future()
        with self._changed:
            self._waiting.append((request, future))
            self._changed.notify()
            # The first queued thread runs the next batch. It waits for the previous batch's callers to submit
            # again, using that batch's duration as the timeout.
            batch = []
            if len(self._waiting) == 1:
                self._changed.wait_for(lambda: not self._is_running)
                self._changed.wait_for(
                    lambda: len(self._waiting) >= self._expected, self._patience
                )
                batch, self._waiting, self._is_running = self._waiting, [], True
        if batch:
            self._serve(batch)
        return future.result()

    def _serve(self, batch: list[tuple[Any, Future]]) -> None:
        start_time, outcomes = time.monotonic(), []
        try:
            outcomes = self._outcomes([request for request, _ in batch])
        finally:
            with self._changed:
                self._is_running, self._expected = False, len(batch) + len(
                    self._waiting
                )
                self._patience = time.monotonic() - start_time
                self._changed.notify()
            for (_, future), outcome in itertools.zip_longest(
                batch, outcomes, fillvalue=InterruptedError()
            ):
                (
                    future.set_exception
                    if isinstance(outcome, Exception)
                    else future.set_result
                )(outcome)

    def _outcomes(self, requests: list) -> list:
        """Return each request's result or error. Failed batches are bisected and retried to isolate the failing fit."""
        try:
            return self._run(requests)
        except Exception as error:
            mid = len(requests) // 2
            return (
                self._outcomes(requests[:mid]) + self._outcomes(requests[mid:])
                if mid
                else [error]
            )


@dataclass
class BlockStates:
    """The per-block states of one fit. ``were_saved`` is true if the last pass updated and persisted them."""

    blocks: DistributedBlocks | LocalBlocks
    key: int
    start: Callable[[Any], Any]
    were_saved: bool = False

    def sum(
        self,
        measure: Callable[[Any, Any], Any],
        advance: Callable[[Any, Any], None],
        large_result: bool = False,
    ) -> Any:
        """Sum ``measure(state, block)`` over all blocks in one pass.

        The states are periodically persisted after a pass; ``advance(state, block)`` updates them beforehand.
        On large datasets, ``large_result`` adds a second stage so that only the total is collected to the driver.
        """
        total, self.were_saved = self.blocks.stateful_sum(
            _StatefulAggregation(measure, advance, self.key, self.start, large_result)
        )
        return total


class _StatefulAggregation(NamedTuple):
    measure: Callable
    advance: Callable
    key: int
    start: Callable
    bulky: bool

    def _state(self, block: Any, states: dict) -> Any:
        if self.key not in states:
            states[self.key] = self.start(block)
        return states[self.key]

    def __call__(self, block: Any, states: dict) -> Any:
        return self.measure(self._state(block, states), block)

    def settle(self, block: Any, states: dict) -> None:
        self.advance(self._state(block, states), block)


class _KeyedAggregation(NamedTuple):
    measure: Callable[[Any], Iterable]
    keys: int
    merge: Callable
    conclude: Callable


class DistributedBlocks(SharedCache):
    """Blocks distributed across the cluster as a cached, checkpointed RDD."""

    passes_are_jobs = True

    def __init__(self, rdd: RDD, row_count: int) -> None:
        super().__init__()
        self._rdd = _cache_and_checkpoint(rdd)
        self._row_count = row_count
        self._depth = max(1, math.ceil(math.log(rdd.getNumPartitions(), REDUCE_FAN_IN)))
        self._states: RDD | None = None
        self._with_states = self._rdd.mapPartitionsWithIndex(_with_empty_states)
        self._state_keys = itertools.count()
        self._open_keys = set()
        self._unsaved_passes = 0
        self._is_closed = False
        self.stateful_sum, self._shuffled = _RequestBatcher(
            self._sum_all
        ), _RequestBatcher(self._reduce_all)

    def __exit__(self, *details: object) -> None:
        self._is_closed = True
        super().__exit__(*details)
        for cached_rdd in filter(None, (self._states, self._rdd)):
            cached_rdd.unpersist()

    def derive(
        self,
        name: Hashable,
        convert: Callable[[Block], Any],
        fuse: bool,
        light: bool = False,
    ) -> DistributedBlocks:
        """Return the converted blocks, computed once and shared by all fits that request the same ``name``.

        Set ``fuse`` to merge small blocks if results do not depend on block boundaries. Set ``light`` to
        coalesce partitions if passes are so cheap that task launch overhead dominates.
        """

        def build_blocks() -> DistributedBlocks:
            rdd = self._rdd
            if light:
                max_partitions = max(
                    rdd.context.defaultParallelism, rdd.getNumPartitions() // 16
                )
                rdd = rdd.coalesce(
                    min(
                        max_partitions,
                        max(2, math.ceil(self._row_count / LIGHT_PASS_ROWS)),
                    )
                )
            return DistributedBlocks(
                (rdd.mapPartitions(_coalesce_blocks) if fuse else rdd).map(convert),
                self._row_count,
            )

        return self.once((name, fuse, light), build_blocks)

    @contextmanager
    def states(self, start: Callable[[Any], Any]) -> Iterator[BlockStates]:
        """Yield per-block states initialised with ``start(block)``. Only states are re-checkpointed, never blocks."""
        key = next(self._state_keys)
        self._open_keys.add(key)
        try:
            yield BlockStates(self, key, start)
        finally:
            self._open_keys.discard(key)

    def sum(self, measure: Callable[[Any], Any]) -> Any:
        """Sum ``measure(block)`` over all blocks in one pass."""
        return self.stateful_sum(partial(_apply_stateless, measure))[0]

    def reduce_by_key(
        self,
        measure: Callable[[Any], Iterable],
        keys: int,
        merge: Callable = add,
        finalize: Callable = np.asarray,
    ) -> dict:
        """Merge ``(key, statistic)`` pairs in one shuffle pass, apply ``finalize`` and collect the results.

        Use this for statistics too large to collect in full. Keys must be integers in ``range(keys)``.
        """
        return self._shuffled(_KeyedAggregation(measure, keys, merge, finalize))

    def _require_open(self) -> None:
        if self._is_closed:
            raise InterruptedError("The training set was closed")

    def _sum_all(self, measures: list[Callable]) -> list[tuple[Any, bool]]:
        self._require_open()
        partial_sums_rdd = self._with_states.mapPartitionsWithIndex(
            partial(_aggregate_partition, measures)
        )
        if self._depth == 1:
            compressed_rdd = partial_sums_rdd.map(_compress_totals)
            has_large_result = any(
                isinstance(measure, _StatefulAggregation) and measure.bulky
                for measure in measures
            )
            if has_large_result and self._row_count >= MIN_ROWS_TO_MERGE_IN_TASKS:
                compressed_rdd = compressed_rdd.repartition(1).mapPartitions(
                    lambda sums: [_compress_totals(_decompress_and_sum(sums))]
                )
            totals = _decompress_and_sum(compressed_rdd.collect())
        else:
            totals = partial_sums_rdd.treeReduce(add, self._depth)
        states_saved = self._save_states(measures)
        return [(total, states_saved) for total in totals]

    def _save_states(self, measures: list[Callable]) -> bool:
        """Persist the states as updated by ``measures`` if a save is due, and return whether they were saved.

        Every pass replays the updates since the last save. For long tasks that costs more than an extra job, so their
        states are also re-cached between checkpoints. Lost partitions are recomputed from the last checkpoint.
        """
        if not self._open_keys:
            return False
        self._unsaved_passes += 1
        should_checkpoint = self._unsaved_passes >= PASSES_PER_CHECKPOINT
        tasks_are_long = (
            self._row_count >= MIN_TASK_ROWS_TO_REFRESH * self._rdd.getNumPartitions()
        )
        if not (
            should_checkpoint
            or (tasks_are_long and self._unsaved_passes % PASSES_PER_REFRESH == 0)
        ):
            return False
        updated_rdd = self._with_states.map(
            partial(_select_updated_states, measures, set(self._open_keys))
        )
        states_rdd = (
            _cache_and_checkpoint(updated_rdd)
            if should_checkpoint
            else _cache(updated_rdd)
        )
        states_rdd._jrdd.count()
        if self._states is not None:
            self._states.unpersist()
        self._states, self._with_states = states_rdd, self._rdd.zip(states_rdd)
        if should_checkpoint:
            self._unsaved_passes = 0
        return True

    def _reduce_all(self, requests: list[_KeyedAggregation]) -> list[dict]:
        self._require_open()
        max_partitions = max(
            self._rdd.getNumPartitions(), self._rdd.context.defaultParallelism
        )
        *key_offsets, key_count = itertools.accumulate(
            (request.keys for request in requests), initial=0
        )
        # With many map tasks, salt the keys and aggregate in two stages to limit each reducer's fan-in.
        salt_buckets = math.ceil(self._rdd.getNumPartitions() / SHUFFLE_FAN_IN)
        measures, _, merge_fns, finalize_fns = zip(*requests, strict=True)

        def emit_salted_pairs(partition: int, blocks: Iterable) -> Iterator:
            _freeze_imports()
            for block in blocks:
                for request_index, measure in enumerate(measures):
                    key_offset = (
                        partition % salt_buckets * key_count
                        + key_offsets[request_index]
                    )
                    yield from (
                        (key_offset + key, (request_index, statistic))
                        for key, statistic in measure(block)
                    )

        def merge(left: tuple, right: tuple) -> tuple:
            return left[0], merge_fns[left[0]](left[1], right[1])

        merged_rdd = self._rdd.mapPartitionsWithIndex(emit_salted_pairs).reduceByKey(
            merge, min(key_count * salt_buckets, max_partitions)
        )
        if salt_buckets > 1:
            merged_rdd = merged_rdd.map(
                lambda pair: (pair[0] % key_count, pair[1])
            ).reduceByKey(merge, min(key_count, max_partitions))
        results: list[dict] = [{} for _ in requests]
        for key, (request_index, result) in merged_rdd.mapValues(
            lambda pair: (pair[0], finalize_fns[pair[0]](pair[1]))
        ).collect():
            results[request_index][key - key_offsets[request_index]] = result
        return results


class LocalBlocks(SharedCache):
    """A bounded sample held as one block in the task that fits the model. Each pass is a local function call."""

    passes_are_jobs = False

    def __init__(self, block: Any) -> None:
        super().__init__()
        self._block, self._states = block, {}

    def derive(
        self,
        name: Hashable,
        convert: Callable[[Block], Any],
        fuse: bool,
        light: bool = False,
    ) -> LocalBlocks:
        return LocalBlocks(convert(self._block))

    @contextmanager
    def states(self, start: Callable[[Any], Any]) -> Iterator[BlockStates]:
        yield BlockStates(self, len(self._states), start)

    def stateful_sum(self, measure: _StatefulAggregation) -> tuple[Any, bool]:
        measure.settle(self._block, self._states)
        return measure(self._block, self._states), True

    def sum(self, measure: Callable[[Any], Any]) -> Any:
        return measure(self._block)

    def reduce_by_key(
        self,
        measure: Callable[[Any], Iterable],
        keys: int,
        merge: Callable = add,
        finalize: Callable = np.asarray,
    ) -> dict:
        return {key: finalize(statistic) for key, statistic in measure(self._block)}


def _cache(rdd: RDD) -> RDD:
    """Cache ``rdd`` with an unbatched serializer, so that two such RDDs can be zipped without reserializing.

    Items are already pickled. At a serialized storage level, the JVM would deserialize them again on every pass.
    """
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _cache_and_checkpoint(rdd: RDD) -> RDD:
    """Cache ``rdd`` and mark it for checkpointing."""
    cached_rdd = _cache(rdd)
    cached_rdd.checkpoint()
    return cached_rdd


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge adjacent small blocks to reduce per-block overhead in every later pass."""
    pending = None
    for block in blocks:
        if pending is not None and len(pending.labels) + len(block.labels) > BLOCK_ROWS:
            yield pending
            pending = None
        pending = (
            block
            if pending is None
            else Block(
                pending.number, *map(np.concatenate, zip(pending[1:], block[1:]))
            )
        )
    if pending is not None:
        yield pending


@cache
def _freeze_imports() -> None:
    """Exclude imported modules from the garbage collection after each task, which takes longer than a short pass."""
    gc.freeze()


def _with_empty_states(partition: int, blocks: Iterable) -> Iterator[tuple[Any, dict]]:
    return ((block, {}) for block in blocks)


def _apply_stateless(measure: Callable, block: Any, states: dict) -> Any:
    return measure(block)


def _apply_aggregations(measures: list[Callable], block_and_states: tuple) -> list:
    _freeze_imports()
    return [measure(*block_and_states) for measure in measures]


def _aggregate_partition(
    measures: list[Callable], partition: int, blocks_and_states: Iterable
) -> list:
    results = map(partial(_apply_aggregations, measures), blocks_and_states)
    return [reduce(add, results, first) for first in results]


class _CompressedArray(NamedTuple):
    shape: tuple[int, ...]
    content: bytes


def _compress_totals(totals: list) -> list:
    """Compress the int64 arrays in ``totals``. ZigZag encoding makes most of the high bytes zero."""

    def compress(values: np.ndarray) -> _CompressedArray:
        byte_planes = (
            ((values << 1) ^ (values >> 63)).ravel().view(np.uint8).reshape(-1, 8).T
        )
        compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
        return _CompressedArray(
            values.shape,
            compressor.compress(byte_planes.tobytes()) + compressor.flush(),
        )

    return [
        (
            compress(total)
            if isinstance(total, np.ndarray) and total.dtype == np.int64
            else total
        )
        for total in totals
    ]


def _decompress_total(total: Any) -> Any:
    if not isinstance(total, _CompressedArray):
        return total
    zigzag = (
        np.frombuffer(zlib.decompress(total.content), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(np.uint64)
    )
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).reshape(total.shape)


def _decompress_and_sum(partial_sums: Iterable[list]) -> list:
    return reduce(
        add, (list(map(_decompress_total, totals)) for totals in partial_sums)
    )


def _select_updated_states(
    measures: list[Callable], keys: set[int], block_and_states: tuple
) -> dict:
    for measure in measures:
        if isinstance(measure, _StatefulAggregation):
            measure.settle(*block_and_states)
    return {key: state for key, state in block_and_states[1].items() if key in keys}
