"""Exact substring deduplication with a sharded, enhanced suffix array.

Every window of ``min_length`` bytes has an *anchor*: its minimizer, the fixed-width substring with the lowest hash.
Consecutive windows that share an anchor form a *fragment*. Equal windows have equal anchors, so the suffix array of
the corpus can be partitioned into independent shards and processed in Spark:

1. Count anchors across the corpus. Fragments whose anchor occurs only once cannot repeat and are filtered out.
2. Deduplicate fragments and partition them into shards by anchor. The suffixes of a frequent anchor are further
   partitioned by a hash of their first window, so shard size does not grow with the corpus.
3. Sort the suffixes of each shard and scan the longest common prefix (LCP) interval tree for maximal repeats,
   comparing bytes rather than hashes.
4. Join the repeats back to every location of their fragments.

Suffixes are truncated at fragment boundaries, so a longer repeat is found as overlapping segments.
``find_maximal_repeats`` merges these segments as long as they have the same occurrences. A text with a short period
has one fragment per period; these consecutive copies are run-length encoded as a single location.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    reverse,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from txnrisk.llm import arrays
from txnrisk.llm.corpus import (
    document_key,
    compute_num_groups,
    salted_join,
    materialize,
    text_or_empty,
)
from txnrisk.llm.suffix_array import find_maximal_intervals, sort_suffixes
from txnrisk.session import ship_package

MIN_LENGTH = 100
BLOCK_BYTES = 8 << 20
FRAGMENTS_PER_SHARD = 4096
PLACES_PER_SALT = 1024
# A fragment's windows are stored as a bitmask in a single long.
MAX_WINDOWS = 64

_LOCATION_SCHEMA = "struct<doc_key: struct<id: long, text_hash: long>, start: long>"
_MEMBERSHIP_SCHEMA = f"struct<offset: long, length: long, n_occurrences: long, earliest: {_LOCATION_SCHEMA}>"


class _Fragments(NamedTuple):
    """Parallel arrays describing fragments: start offset (``first``), window count and run length (``copies``)."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    copies: np.ndarray


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    fragments_per_shard: int = FRAGMENTS_PER_SHARD,
) -> DataFrame:
    """Find maximal repeats of at least ``min_length`` bytes, with one row per occurrence.

    Returns ``group_id``, ``n_occurrences``, ``length``, ``doc_id``, ``start`` (in UTF-8 bytes) and ``is_earliest``.
    If a long substring of a repeat also occurs elsewhere, it forms its own group, and the parts before and after it
    may form two more. Repeats never cross document boundaries. Duplicate input rows count as repeats of each other.
    """
    locations = _find_candidate_fragments(docs, min_length)
    occurrences = _join_to_locations(
        _scan_shards(locations, min_length, fragments_per_shard), locations
    )
    occurrences = occurrences.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    copy_location = _shift_location(
        col("place"), col("copy") * (col("size") - min_length + 1)
    )
    occurrences = occurrences.select(
        "doc_id", copy_location.alias("place"), inline("repeats")
    )
    occurrences = materialize(
        occurrences.withColumn(
            "place", _shift_location(col("place"), col("offset"))
        ).drop("offset")
    )

    # Segments of the same repeat occur in the same documents, at the same offsets from the earliest occurrence.
    start = col("earliest.start")
    end = col("earliest.start") + col("length")
    pattern_hash = F.sum(
        xxhash64(_shift_location(col("place"), -start)).cast("decimal(28, 0)")
    ).alias("pattern")
    pattern_window = Window.partitionBy("pattern", "earliest.doc_key").orderBy(
        start, "length"
    )
    prev_max_end = F.max(end).over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = occurrences.groupBy("earliest", "length").agg(pattern_hash)
    segments = segments.withColumn("opens", coalesce(start > prev_max_end, lit(True)))
    segments = segments.withColumn("run", count_if("opens").over(pattern_window))
    merged_end = F.max(end).over(
        Window.partitionBy("pattern", "earliest.doc_key", "run")
    )
    first_segments = segments.select(
        "earliest", "length", "opens", (merged_end - start).alias("whole_length")
    ).filter("opens")
    return salted_join(
        occurrences, first_segments, ["earliest", "length"], ["place"]
    ).select(
        md5(to_json(struct("earliest", "length"))).alias("group_id"),
        "n_occurrences",
        col("whole_length").alias("length"),
        "doc_id",
        "place.start",
        (col("place") == col("earliest")).alias("is_earliest"),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    fragments_per_shard: int = FRAGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove all but the earliest occurrence in each repeat group.

    This removes exactly the bytes covered by a substring of ``min_length`` bytes that also starts earlier: in a
    document with a smaller id, or at a lower offset in the same document. Returns ``doc_id``, ``n_bytes``, ``removed``
    (maximal spans as ``start`` and ``end``) and ``kept``, which is binary because a span can split a UTF-8 character.

    Nothing is removed from null or short texts. Null ids sort last, and different texts with the same id are ordered
    by hash. Duplicate input rows do not count as repeats of each other; both get the same result.
    """
    locations = _find_candidate_fragments(docs, min_length)
    # Reduce each fragment's groups to one span before the join, since a fragment can have very many locations.
    later_repeats = F.filter(
        "repeats",
        lambda repeat: repeat.earliest
        != _shift_location(col("first_place"), repeat.offset),
    )
    fragment_spans = _scan_shards(locations, min_length, fragments_per_shard).select(
        "fragment_id",
        "anchor_count",
        "first_place",
        _repeated_span(later_repeats).alias("at_first_place"),
        _repeated_span(col("repeats")).alias("elsewhere"),
    )
    span = when(col("place") == col("first_place"), col("at_first_place")).otherwise(
        col("elsewhere")
    )
    # Each consecutive copy after the first duplicates the previous one.
    period = when(col("copies") > 1, col("size") - min_length + 1)
    start = col("place.start") + coalesce(span.start, period)
    end = col("place.start") + coalesce(
        (col("copies") - 1) * period + col("size"), span.end
    )
    spans_by_doc = (
        _join_to_locations(fragment_spans, locations)
        .select("place.doc_key", start.alias("start"), (end - start).alias("length"))
        .filter(col("start").isNotNull())
        .groupBy("doc_key")
        .agg(collect_set(struct("start", "length")).alias("cuts"))
    )

    def remove_spans_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, arrays.split_batches(batches))

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return (
        _with_document_key(docs)
        .join(spans_by_doc, "doc_key", "left")
        .drop("doc_key")
        .mapInArrow(remove_spans_from_batches, schema)
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )


def _shift_location(place: Column, offset: Column) -> Column:
    return place.withField("start", place.start + offset)


def _find_candidate_fragments(docs: DataFrame, min_length: int) -> DataFrame:
    """Return a materialized DataFrame with one row per location of each fragment whose anchor occurs more than once."""
    if not 1 <= min_length <= 1 << (arrays.SCAN_BITS - 1):
        raise ValueError(
            f"min_length must be between 1 and {1 << (arrays.SCAN_BITS - 1)}"
        )
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    block_count = compute_num_groups(spark, total_bytes, BLOCK_BYTES)

    def group_by_block():
        return (
            _with_document_key(docs)
            .withColumn("block", pmod(xxhash64("doc_key"), lit(block_count)))
            .groupBy("block")
        )

    def count_anchors(key: tuple, block: pa.Table) -> pa.Table:
        fragments = _extract_fragments(
            *arrays.flatten_text_bytes(block["text"]), min_length
        )
        anchors, counts = np.unique(
            np.append(fragments.anchor, fragments.anchor[fragments.copies > 1]),
            return_counts=True,
        )
        return pa.table(
            {
                "block": np.full(len(anchors), key[0].as_py()),
                "anchor": anchors,
                "anchor_count": counts,
            }
        )

    def extract_candidates(block: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return _fragments_with_anchors(block, repeated_anchors, min_length)

    # Counts are pre-aggregated, so an anchor has one row per block regardless of its frequency.
    repeated_anchors = (
        group_by_block()
        .applyInArrow(count_anchors, "block long, anchor long, anchor_count long")
        .withColumn(
            "anchor_count", F.sum("anchor_count").over(Window.partitionBy("anchor"))
        )
        .filter(col("anchor_count") > 1)
    )
    schema = f"doc_id long, place {_LOCATION_SCHEMA}, anchor long, anchor_count long, copies long, fragment binary"
    return materialize(
        group_by_block()
        .cogroup(repeated_anchors.groupBy("block"))
        .applyInArrow(extract_candidates, schema)
    )


@cache
def _rolling_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the rolling hash base (from exponent 1) and of its modular inverse (from exponent 0)."""
    base = 0x9E3779B97F4A7C15
    count = 1 << arrays.SCAN_BITS
    inverse_powers = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
    return np.cumprod(np.full(count, base, np.uint64)), inverse_powers * np.uint64(base)


def _extract_fragments(
    data: np.ndarray, text_offsets: np.ndarray, min_length: int
) -> _Fragments:
    """Extract fragments and their anchor hashes from the texts. Hash collisions only add extra candidates."""
    kmers_per_window = min(MAX_WINDOWS, (2 * min_length + 2) // 3)
    anchor_width = min_length - kmers_per_window + 1
    powers, inverse_powers = _rolling_hash_powers()

    def compute_rolling_hashes(chunk: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        return (
            prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
        ) * inverse_powers[: len(prefix_sums) - anchor_width]

    fragment_batches = [np.empty((len(_Fragments._fields), 0), np.int64)]
    for text_idx, anchor_starts, starts, window_counts in arrays.find_minimizers(
        data, text_offsets, compute_rolling_hashes, anchor_width, kmers_per_window
    ):
        if len(anchor_starts):
            anchor_bytes = np.zeros(
                (len(anchor_starts), -(-anchor_width // 8) * 8), np.uint8
            )
            anchor_bytes[:, :anchor_width] = sliding_window_view(data, anchor_width)[
                anchor_starts
            ]
            anchor_hashes = arrays.combine_hashes(anchor_bytes.view(np.int64).T)
            fragment_batches.append(
                _merge_consecutive_duplicates(
                    _Fragments(
                        text_idx,
                        starts,
                        window_counts,
                        anchor_hashes,
                        np.ones_like(text_idx),
                    ),
                    data,
                    min_length,
                )
            )
    return _Fragments(*np.hstack(fragment_batches))


def _merge_consecutive_duplicates(
    fragments: _Fragments, data: np.ndarray, min_length: int
) -> _Fragments:
    """Run-length encode consecutive fragments with identical bytes."""
    text_idx, starts, window_counts, anchors, copies = fragments
    candidates = 1 + np.flatnonzero(
        (anchors[1:] == anchors[:-1])
        & (window_counts[1:] == window_counts[:-1])
        & (text_idx[1:] == text_idx[:-1])
    )
    is_run_start = np.ones(len(text_idx), bool)
    for period in np.unique(window_counts[candidates]):
        indices = candidates[window_counts[candidates] == period]
        size = period + min_length - 1
        start = starts[indices[0]]
        end = starts[indices[-1]] + size
        mismatch_cumsum = arrays.sizes_to_offsets(
            data[start:end] != data[start - period : end - period]
        )
        is_run_start[indices] = (
            mismatch_cumsum[starts[indices] - start + size]
            > mismatch_cumsum[starts[indices] - start]
        )
    run_starts = np.flatnonzero(is_run_start)
    return _Fragments(
        text_idx[run_starts],
        starts[run_starts],
        window_counts[run_starts],
        anchors[run_starts],
        np.add.reduceat(copies, run_starts),
    )


def _fragments_with_anchors(
    block: pa.Table, repeated_anchors: pa.Table, min_length: int
) -> pa.Table:
    """Return the fragments in a block of documents whose anchors are in ``repeated_anchors``."""
    data, text_offsets = arrays.flatten_text_bytes(block["text"])
    fragments = _extract_fragments(data, text_offsets, min_length)
    anchor_idx = pc.index_in(fragments.anchor, repeated_anchors["anchor"])
    text_idx, starts, window_counts, _, copies = (
        values[anchor_idx.is_valid().to_numpy(zero_copy_only=False)]
        for values in fragments
    )
    content = data.tobytes()
    ends = starts + window_counts + min_length - 1
    fragment_bytes = (
        content[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    doc_keys = block["doc_key"].take(text_idx).combine_chunks()
    doc_keys = arrays.to_struct_array(
        id=doc_keys.field("id"), text_hash=doc_keys.field("text_hash")
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(text_idx),
            "place": arrays.to_struct_array(
                doc_key=doc_keys, start=starts - text_offsets[text_idx]
            ),
            "anchor": repeated_anchors["anchor"].take(anchor_idx.drop_null()),
            "anchor_count": repeated_anchors["anchor_count"].take(
                anchor_idx.drop_null()
            ),
            "copies": copies,
            "fragment": pa.array(fragment_bytes, pa.binary(), size=len(starts)),
        }
    )


def _scan_shards(
    locations: DataFrame, min_length: int, fragments_per_shard: int
) -> DataFrame:
    """Return the repeat groups that each distinct fragment belongs to, with one row per fragment and shard."""
    shard_count = compute_num_groups(
        locations.sparkSession, locations.count(), fragments_per_shard
    )
    partition_count = ceil(col("anchor_count") / fragments_per_shard)
    offsets = sequence(lit(0), length("fragment") - min_length)
    partition_ids = transform(
        offsets,
        lambda offset: pmod(
            xxhash64(substring("fragment", offset + 1, min_length)), partition_count
        ),
    )
    window_mask = aggregate(
        reverse("part_of"),
        lit(0).cast("long"),
        lambda mask, partition_id: _append_bit(mask, partition_id == col("part")),
    )
    sharded_fragments = (
        locations.groupBy("anchor", "anchor_count", "fragment")
        .agg(F.sum("copies").alias("n_places"), F.min("place").alias("first_place"))
        .withColumn("part_of", when(partition_count > 1, partition_ids))
        .withColumn("part", explode_outer(array_distinct("part_of")))
        .withColumn(
            "windows",
            coalesce(window_mask, _low_bit_mask(length("fragment") - min_length + 1)),
        )
        .withColumn("shard", pmod(xxhash64("anchor", "part"), lit(shard_count)))
        .drop("part_of", "part")
    )

    def scan(shard: pa.Table) -> pa.Table:
        return _scan_shard(shard, min_length)

    schema = f"fragment binary, anchor_count long, first_place {_LOCATION_SCHEMA}, repeats array<{_MEMBERSHIP_SCHEMA}>"
    return (
        sharded_fragments.groupBy("shard")
        .applyInArrow(scan, schema)
        .withColumn("fragment_id", _fragment_id())
        .drop("fragment")
    )


def _scan_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Build the enhanced suffix array of a shard and return its maximal repeats, grouped by fragment."""
    fragment_idx, suffix_offsets, weights = _enumerate_suffixes(shard)
    intervals = np.empty((0, 3), np.int64)
    order = np.empty(0, np.int64)
    if len(fragment_idx):
        suffixes = sort_suffixes(
            *arrays.flatten_text_bytes(shard["fragment"]), fragment_idx, suffix_offsets
        )
        intervals = find_maximal_intervals(suffixes, min_length)
        order = suffixes.order
    lengths, interval_starts, interval_ends = intervals.T
    suffix_idx = order[arrays.ranges(interval_starts, interval_ends - interval_starts)]
    group_offsets = arrays.sizes_to_offsets(interval_ends - interval_starts)

    first_locations = (
        shard["first_place"].combine_chunks().take(fragment_idx[suffix_idx])
    )
    doc_key = first_locations.field("doc_key")
    start = first_locations.field("start").to_numpy() + suffix_offsets[suffix_idx]
    group_idx = arrays.offsets_to_segment_ids(group_offsets)
    location_order = np.lexsort(
        (
            start,
            doc_key.field("text_hash").to_numpy(),
            doc_key.field("id").to_numpy(),
            group_idx,
        )
    )
    earliest = arrays.to_struct_array(doc_key=doc_key, start=start).take(
        location_order[group_offsets[:-1]]
    )
    occurrence_counts = np.diff(
        arrays.sizes_to_offsets(weights[suffix_idx])[group_offsets]
    )

    output_idx = np.flatnonzero(weights[suffix_idx])
    output_idx = output_idx[
        np.argsort(fragment_idx[suffix_idx[output_idx]], kind="stable")
    ]
    suffix_idx = suffix_idx[output_idx]
    group_idx = group_idx[output_idx]
    repeats = arrays.to_struct_array(
        offset=suffix_offsets[suffix_idx],
        length=lengths[group_idx],
        n_occurrences=occurrence_counts[group_idx],
        earliest=earliest.take(group_idx),
    )
    run_starts = arrays.find_run_starts(fragment_idx[suffix_idx])
    matched_fragments = shard.select(["fragment", "anchor_count", "first_place"]).take(
        fragment_idx[suffix_idx[run_starts]]
    )
    return matched_fragments.append_column(
        "repeats", arrays.to_list_array(np.append(run_starts, len(suffix_idx)), repeats)
    )


def _enumerate_suffixes(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, offset and weight (number of locations) of each suffix to sort."""
    window_masks = shard["windows"].to_numpy()
    location_counts = shard["n_places"].to_numpy()
    _, anchor_idx, fragments_per_anchor = np.unique(
        shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    # A fragment that shares its anchor with no other fragment can only repeat as a whole.
    fragment_idx, suffix_offsets = _find_set_bits(
        np.where(fragments_per_anchor[anchor_idx] > 1, window_masks, window_masks & 1)
    )
    # Add a zero-weight copy of each fragment with multiple locations, so that it forms an LCP interval with itself.
    duplicate_idx = fragment_idx[
        (suffix_offsets == 0) & (location_counts[fragment_idx] > 1)
    ]
    zeros = np.zeros_like(duplicate_idx)
    return (
        np.append(fragment_idx, duplicate_idx),
        np.append(suffix_offsets, zeros),
        np.append(location_counts[fragment_idx], zeros),
    )


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit in an array of 64-bit masks."""
    bits = np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), MAX_WINDOWS)


def _low_bit_mask(bit_count: Column) -> Column:
    return call_function(
        "shiftrightunsigned",
        lit(-1).cast("long"),
        (MAX_WINDOWS - bit_count).cast("int"),
    )


def _append_bit(mask: Column, bit: Column) -> Column:
    return shiftleft(mask, 1).bitwiseOR(bit.cast("long"))


def _repeated_span(repeats: Column) -> Column:
    """Return the byte span covered by ``repeats``. It is contiguous because all windows of a fragment overlap."""
    ends = transform(repeats, lambda repeat: repeat.offset + repeat.length)
    return struct(
        array_min(repeats.offset).alias("start"), array_max(ends).alias("end")
    )


def _fragment_id() -> Column:
    return substring(unhex(sha2("fragment", 256)), 1, 16)


def _join_to_locations(fragment_results: DataFrame, locations: DataFrame) -> DataFrame:
    """Join per-fragment results to their locations, salting the join key in proportion to the anchor count."""
    salt_count = ceil(col("anchor_count") / PLACES_PER_SALT)
    salted_locations = locations.select(
        "doc_id",
        "place",
        "copies",
        length("fragment").alias("size"),
        _fragment_id().alias("fragment_id"),
        pmod(xxhash64("place"), salt_count).alias("salt"),
    )
    # Materialize the results to release the shuffled fragment bytes before the locations are shuffled.
    replicated_results = (
        materialize(fragment_results)
        .withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
        .drop("anchor_count")
    )
    return salted_locations.join(replicated_results, ["fragment_id", "salt"])


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the overlapping or adjacent spans in ``cuts`` and remove them from each text."""
    data, text_offsets = arrays.flatten_text_bytes(batch["text"])
    spans = batch["cuts"].flatten()
    span_text_idx = arrays.offsets_to_segment_ids(batch["cuts"].offsets.to_numpy())
    # Leave a one-byte gap between texts so that spans never merge across text boundaries.
    padded_offsets = text_offsets + np.arange(len(text_offsets))
    starts = padded_offsets[span_text_idx] + spans.field("start").to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + spans.field("length").to_numpy())
    has_gap = np.append(starts, padded_offsets[-1] + 1) > np.append(-1, ends)
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_idx = arrays.offsets_to_segment_ids(span_offsets)

    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([starts - text_idx, ends - text_idx]).ravel(),
            [len(data)],
        ]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    retained_offsets = (
        text_offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    ).astype(np.int32)
    merged_spans = arrays.to_struct_array(
        start=starts - padded_offsets[text_idx], end=ends - padded_offsets[text_idx]
    )
    buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(text_offsets),
            "removed": arrays.to_list_array(span_offsets, merged_spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
        }
    )
