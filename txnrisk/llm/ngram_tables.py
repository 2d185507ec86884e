"""Partitioned n-gram tables: aggregate and join n-grams in compressed bundles instead of one row per n-gram.

A corpus has several n-grams per word, so one Spark row per n-gram would shuffle ten times the size of the text. Each
row is instead ``(part, entries)``: all n-grams of one order that hash to one shard, as a compressed matrix. Its first
rows are word ids, last word first, and the rest are values to sum. Tasks pre-aggregate before the shuffle, and the
hash covers the whole n-gram, so neither frequent words nor frequent phrases cause partition skew.

Each task sends to at most ``MAX_FAN_OUT`` receivers; otherwise bundles would shrink as the corpus grows. With more
shards, bundles pass through relays, each of which merges a shard range and repartitions it into narrower ranges.
"""

from __future__ import annotations

import ctypes
import math
import platform
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from txnrisk.llm import arrays
from txnrisk.vectors import gather

MAX_FAN_OUT = 256
BUNDLE_SCHEMA = "part long, sender long, entries binary"

Bundle = tuple[int, int, bytes]

_WIDE_VALUE_MARKER = (1 << 24) - 1
_HEADER = struct.Struct("<IB?")


class ShardLayout(NamedTuple):
    """Layout of one shuffle hop: each n-gram order has ``shards`` shards, and each bundle covers ``span`` of them."""

    shards: int
    fan_out: int
    span: int

    @classmethod
    def of(cls, min_shards: int) -> ShardLayout:
        """Create the first-hop layout for at least ``min_shards`` shards."""
        num_hops = max(1, math.ceil(math.log(min_shards, MAX_FAN_OUT)))
        fan_out = math.ceil(min_shards ** (1 / num_hops))
        return cls(fan_out**num_hops, fan_out, fan_out ** (num_hops - 1))

    def onward(self) -> ShardLayout:
        """Return the layout of the next hop."""
        return self._replace(span=self.span // self.fan_out)

    def order_of(self, partition_id: int | np.ndarray) -> int | np.ndarray:
        """Return the n-gram order of a partition."""
        return partition_id // self.shards + 1


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    """Return the worker's compressor. Match search is minimal, as byte planes only benefit from entropy coding."""
    _configure_malloc()
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    return zstandard.ZstdCompressor(compression_params=params)


def _configure_malloc() -> None:
    """Configure glibc to reuse freed array memory across partitions, avoiding repeated page faults."""
    if platform.libc_ver()[0] == "glibc":
        trim_threshold, mmap_threshold = -1, -3
        ctypes.CDLL(None).mallopt(trim_threshold, 256 << 20)
        ctypes.CDLL(None).mallopt(mmap_threshold, 32 << 20)


def pack(matrix: np.ndarray, ascending: bool = True) -> bytes:
    """Compress a matrix of non-negative longs, most of which fit in three bytes.

    If ``ascending`` is set, the first row must be sorted and is delta-encoded.
    """
    values = matrix.astype(np.int64)
    if ascending:
        values[0, 1:] -= matrix[0, :-1]
    wide_values = values[values >= _WIDE_VALUE_MARKER]
    narrow_values = np.minimum(values, _WIDE_VALUE_MARKER).astype(np.uint32, order="C")
    stream = _get_compressor().compressobj(3 * values.size + wide_values.nbytes)
    chunks = [_HEADER.pack(values.shape[1], values.shape[0], ascending)]
    # Write each byte plane as a separate block so that it gets its own entropy code.
    for plane in (
        row for shift in (0, 8, 16) for row in (narrow_values >> shift).astype(np.uint8)
    ):
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join(
        [*chunks, stream.compress(wide_values.astype("<i8").tobytes()), stream.flush()]
    )


def unpack(payload: bytes) -> np.ndarray:
    """Decompress a matrix serialized by ``pack``."""
    width, height, ascending = _HEADER.unpack_from(payload)
    content = zstandard.decompress(memoryview(payload)[_HEADER.size :])
    planes = np.frombuffer(content, np.uint8, 3 * height * width).reshape(
        3, height, width
    )
    narrow_values = (
        planes[2].astype(np.uint32) << 16 | planes[1].astype(np.uint32) << 8 | planes[0]
    )
    values = narrow_values.astype(np.int64)
    values[narrow_values == _WIDE_VALUE_MARKER] = np.frombuffer(
        content[planes.size :], "<i8"
    )
    if ascending:
        np.cumsum(values[0], out=values[0])
    return values


def unpack_all(bundles: pa.Table) -> list[np.ndarray]:
    """Decompress the matrix of each bundle."""
    return [unpack(payload.as_py()) for payload in bundles["entries"]]


def take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``matrix[:, indices]``, several times faster than fancy indexing."""
    result = np.empty((len(matrix), len(indices)), matrix.dtype)
    for row, out_row in zip(matrix, result, strict=True):
        row.take(indices, out=out_row, mode="wrap")
    return result


def sort_keys(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Encode n-grams as integer keys that preserve order and equality. Keys are only comparable within one call."""
    keys = np.zeros(len(ngrams[0]), np.uint64)
    key_space_size = 1
    for word_ids in ngrams:
        wide_indices = np.flatnonzero(word_ids >= _WIDE_VALUE_MARKER)
        digits = word_ids.astype(np.uint64)
        digits[wide_indices] = 0
        hashes, hash_ranks = np.unique(word_ids[wide_indices], return_inverse=True)
        radix = int(digits.max(initial=0)) + 1 + len(hashes)
        digits[wide_indices] = radix - len(hashes) + hash_ranks
        if key_space_size * radix >= 1 << 64:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            keys = ranks.astype(np.uint64)
            key_space_size = len(unique_keys)
        keys *= np.uint64(radix)
        keys += digits
        key_space_size *= radix
    return keys


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort indices and the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        sort_indices = np.argsort(keys, kind="stable")
        return sort_indices, gather(keys, sort_indices)
    # A plain sort is much faster than argsort, so pack the indices into the low bits when they fit.
    packed_keys = keys << np.uint64(index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    return packed_keys.view(np.int64) & (
        (1 << index_bits) - 1
    ), packed_keys >> np.uint64(index_bits)


def sum_by_ngram(entries: np.ndarray, order: int) -> np.ndarray:
    """Group entries by n-gram (the first ``order`` rows) and sum their values. The result is sorted by n-gram."""
    sort_indices, keys = _stable_sort(sort_keys(entries[:order]))
    last_indices = np.append(arrays.find_run_starts(keys), len(keys))[1:] - 1
    totals = take_columns(
        np.cumsum(take_columns(entries[order:], sort_indices), axis=1), last_indices
    )
    return np.vstack(
        [
            take_columns(entries[:order], gather(sort_indices, last_indices)),
            np.diff(totals, prepend=0),
        ]
    )


def _assign_shard_ranges(ngrams: np.ndarray, layout: ShardLayout) -> np.ndarray:
    num_ranges = layout.shards // layout.span
    ids = (arrays.combine_hashes(ngrams).view(np.uint64) >> np.uint64(32)) * np.uint64(
        num_ranges
    ) >> np.uint64(32)
    return ids.astype(np.min_scalar_type(num_ranges))


def partition_entries(
    entries: np.ndarray, order: int, layout: ShardLayout, sender: int
) -> Iterator[Bundle]:
    """Partition sorted entries into one bundle per shard range. Each range has as many relays as shards."""
    range_ids = _assign_shard_ranges(entries[:order], layout)
    relay = hash((sender,)) % layout.span
    sort_indices = np.argsort(range_ids, kind="stable")
    entries = take_columns(entries, sort_indices)
    range_ids = gather(range_ids, sort_indices)
    for start, end in pairwise([*arrays.find_run_starts(range_ids), len(range_ids)]):
        partition_id = (
            (order - 1) * layout.shards + int(range_ids[start]) * layout.span + relay
        )
        yield partition_id, sender, pack(entries[:, start:end])


def to_record_batch(bundles: Iterable[Bundle]) -> pa.RecordBatch:
    """Convert bundles to an Arrow record batch with ``BUNDLE_SCHEMA``."""
    schema = pa.struct(
        [("part", pa.int64()), ("sender", pa.int64()), ("entries", pa.binary())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(bundles), schema))


def to_arrow_table(bundles: Iterable[Bundle]) -> pa.Table:
    """Convert bundles to an Arrow table with ``BUNDLE_SCHEMA``."""
    return pa.Table.from_batches([to_record_batch(bundles)])


def _relay_bundles(bundles_df: DataFrame, layout: ShardLayout) -> DataFrame:
    def merge_and_repartition(key: tuple, group: pa.Table) -> pa.Table:
        partition_id = key[0].as_py()
        order = layout.order_of(partition_id)
        return to_arrow_table(
            partition_entries(
                sum_by_ngram(np.hstack(unpack_all(group)), order),
                order,
                layout.onward(),
                partition_id,
            )
        )

    return bundles_df.groupBy("part").applyInArrow(merge_and_repartition, BUNDLE_SCHEMA)


def shuffle_bundles(bundles_df: DataFrame, layout: ShardLayout) -> GroupedData:
    """Shuffle bundles through any relay hops and group them by final partition."""
    return (
        shuffle_bundles(_relay_bundles(bundles_df, layout), layout.onward())
        if layout.span > 1
        else bundles_df.groupBy("part")
    )


def search_ngrams(sorted_ngrams: np.ndarray, query_ngrams: np.ndarray) -> np.ndarray:
    """Return the index of each query n-gram in ``sorted_ngrams``, or one past the last index if it is missing."""
    count = sorted_ngrams.shape[1]
    keys = sort_keys(
        [
            np.concatenate(word_ids)
            for word_ids in zip(sorted_ngrams, query_ngrams, strict=True)
        ]
    )
    sort_indices, query_keys = _stable_sort(keys[count:])
    insertion_points = np.searchsorted(keys[:count], query_keys)
    match_indices = np.empty(len(sort_indices), np.int64)
    match_indices[sort_indices] = np.where(
        gather(keys, insertion_points) == query_keys, insertion_points, count
    )
    return match_indices


def look_up_ngrams(
    table_df: DataFrame,
    requests_df: DataFrame,
    layout: ShardLayout,
    numbers: Sequence[int],
) -> DataFrame:
    """Look up the n-grams of each request bundle and return their values to its sender. Missing n-grams get zeros.

    ``numbers`` gives the number of values per n-gram for each order.
    """
    if layout.span > 1:
        # A relay uses the responses from the next hop as its lookup table.
        table_df = look_up_ngrams(
            table_df, _relay_bundles(requests_df, layout), layout.onward(), numbers
        )

    def look_up_partition(key: tuple, table: pa.Table, requests: pa.Table) -> pa.Table:
        if not len(requests):
            return to_arrow_table([])
        partition_id = key[0].as_py()
        query_ngrams = unpack_all(requests)
        order = layout.order_of(partition_id)
        if layout.span > 1:
            distinct_ngrams = sum_by_ngram(np.hstack(query_ngrams), order)
            entries = np.vstack(
                [
                    distinct_ngrams,
                    align_responses(distinct_ngrams, table, layout.onward()),
                ]
            )
        else:
            (entries,) = unpack_all(table) or [
                np.empty((order + numbers[order - 1], 0), np.int64)
            ]
        values = np.pad(entries[order : order + numbers[order - 1]], ((0, 0), (0, 1)))
        results = take_columns(
            values, search_ngrams(entries[:order], np.hstack(query_ngrams))
        )
        responses = np.split(
            results,
            np.cumsum([ngrams.shape[1] for ngrams in query_ngrams])[:-1],
            axis=1,
        )
        senders = requests["sender"].to_pylist()
        return to_arrow_table(
            (sender, partition_id, pack(response, False))
            for sender, response in zip(senders, responses, strict=True)
        )

    return (
        table_df.groupBy("part")
        .cogroup(requests_df.groupBy("part"))
        .applyInArrow(look_up_partition, BUNDLE_SCHEMA)
    )


def align_responses(
    ngrams: np.ndarray, responses: pa.Table, layout: ShardLayout
) -> np.ndarray:
    """Reorder the responses to ``partition_entries(ngrams, ...)`` to match the order of ``ngrams``."""
    matching = responses.filter(
        layout.order_of(responses["sender"].to_numpy()) == len(ngrams)
    ).sort_by("sender")
    inverse_indices = np.empty(ngrams.shape[1], np.int64)
    inverse_indices[np.argsort(_assign_shard_ranges(ngrams, layout), kind="stable")] = (
        np.arange(len(inverse_indices))
    )
    return take_columns(np.hstack(unpack_all(matching)), inverse_indices)
