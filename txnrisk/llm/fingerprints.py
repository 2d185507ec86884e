"""Similarity digests from statistically improbable features (Roussev, "Data fingerprinting with similarity digests").

Each byte window is assigned an entropy level, and levels are ranked by corpus frequency. A window is selected as a
feature if it is the rarest in enough sliding neighbourhoods. Features are inserted into a sequence of small Bloom
filters, and two digests are compared by how many bits their filters share beyond chance. Windows are half the usual
size for binary files, since prose documents are typically only a few thousand bytes long.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from txnrisk.llm import arrays
from txnrisk.llm.corpus import text_or_empty
from txnrisk.session import ship_package

WINDOW_BYTES = 32
NEIGHBOURHOOD = 32
MIN_WINS = 8
MAX_ENTROPY_LEVEL = 1000

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Bit overlap counts only if it is this many standard deviations above the expected overlap of unrelated filters.
CHANCE_DEVIATIONS = 3

_SLICE_BYTES = 1 << 20
_FILTER_PAIR_BATCH_SIZE = 1 << 15
_PRECISION = 16


def compute_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy, from 0 (all bytes equal) to ``MAX_ENTROPY_LEVEL`` (all bytes distinct).

    Entropy is derived from the sum of c log c over the byte counts c. Sliding the window changes one count at each
    end, so the sum is updated incrementally. Fixed-point arithmetic keeps it independent of the window's position.
    """
    counts = np.arange(WINDOW_BYTES + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    term_deltas = np.diff(
        np.rint(terms / terms[-1] * (MAX_ENTROPY_LEVEL << _PRECISION))
    ).astype(np.int32)
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        equal_before[lag:] += equal
        equal_after[:-lag] += equal
    deltas = term_deltas.take(equal_before)
    deltas[WINDOW_BYTES:] -= term_deltas.take(equal_after[:-WINDOW_BYTES])
    return MAX_ENTROPY_LEVEL - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _PRECISION
    )


def compute_rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank entropy levels by their frequency across all corpus windows, with 0 for the rarest.

    Digests are comparable only if they were built with the same ranks, so store the ranks alongside them.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(MAX_ENTROPY_LEVEL + 1, np.int64)
        for batch in arrays.split_batches(batches, 1 << arrays.SCAN_BITS):
            data, offsets = arrays.flatten_text_bytes(batch["text"])
            levels = compute_entropy_levels(data)
            tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
            cross_boundary = arrays.ranges(offsets[1:] - tail_lengths, tail_lengths)
            histogram += np.bincount(levels, minlength=len(histogram))
            histogram -= np.bincount(
                levels[cross_boundary[cross_boundary < len(levels)]],
                minlength=len(histogram),
            )
        yield pa.record_batch(
            {"level": np.arange(len(histogram)), "windows": histogram}
        )

    ship_package(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_levels, "level long, windows long"
    )
    totals = dict(partial_counts.groupBy("level").sum("windows").collect())
    levels_by_rarity = sorted(
        range(MAX_ENTROPY_LEVEL + 1), key=lambda level: (totals.get(level, 0), -level)
    )
    return np.argsort(levels_by_rarity).tolist()


def digest_texts(texts: pa.Array, ranks: Sequence[int]) -> list[str]:
    """Compute the digest of each non-null text as a Base64-encoded sequence of Bloom filters.

    A text too short or repetitive to yield features uses its entire content as a single feature. An empty text
    produces an empty digest.
    """
    data, offsets = arrays.flatten_text_bytes(texts)
    text_idx, hashes = _features(
        data, offsets, np.array(ranks, np.uint32) << arrays.SCAN_BITS
    )
    feature_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    filter_offsets = arrays.sizes_to_offsets(
        -(-np.diff(feature_offsets) // FEATURES_PER_FILTER)
    )
    filter_idx = (
        filter_offsets[text_idx]
        + (np.arange(len(text_idx)) - feature_offsets[text_idx]) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    filters_by_text = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return [base64.b64encode(filters.tobytes()).decode() for filters in filters_by_text]


def compare_digests(left: str, right: str) -> float:
    """Estimate the fraction of content two digests share, from 0 (no overlap) to 1 (identical).

    Each filter is paired with its best match in the other digest. Overlap beyond chance is scaled so that a filter
    fully contained in the other gets full weight, and the sum is divided by the total set bits in both digests.
    """
    if left == right or not left or not right:
        return float(left == right)
    left_filters = _decode_filters(left)
    right_filters = _decode_filters(right)
    right_bits = _popcounts(right_filters)
    left_total = 0.0
    right_best = np.zeros(len(right_filters))
    batch_size = max(1, _FILTER_PAIR_BATCH_SIZE // len(right_filters))
    for start in range(0, len(left_filters), batch_size):
        left_batch = left_filters[start : start + batch_size, None]
        left_bits = _popcounts(left_batch)
        max_overlap = np.minimum(left_bits, right_bits)
        expected = left_bits * right_bits / FILTER_BITS
        variance = (
            expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
        )
        cutoff = np.minimum(
            expected + CHANCE_DEVIATIONS * np.sqrt(variance) + 1, max_overlap - 0.5
        )
        scores = (
            np.maximum(_popcounts(left_batch & right_filters) - cutoff, 0)
            / (max_overlap - cutoff)
            * max_overlap
        )
        left_total = left_total + scores.max(axis=1).sum()
        right_best = np.maximum(right_best, scores.max(axis=0))
    return min(
        1.0,
        (left_total + right_best.sum())
        / (_popcounts(left_filters).sum() + right_bits.sum()),
    )


def digest(text: Column, ranks: Sequence[int]) -> Column:
    """Compute the digest of a text column using ``ranks`` from ``compute_rarity_ranks``. Null is treated as empty."""
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def digest_batch(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.array(
            [
                encoded
                for batch in batches
                for encoded in digest_texts(batch["text"], ranks)
            ],
            pa.string(),
        )

    return digest_batch(coalesce(text, lit("")))


def digest_similarity(left: Column, right: Column) -> Column:
    """Apply ``compare_digests`` to two columns. Null is treated as an empty digest."""
    ship_package(SparkSession.active())

    @arrow_udf("double")
    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    compare_digests, left_digests.to_pylist(), right_digests.to_pylist()
                )
            ),
            pa.float64(),
        )

    return compare_batch(coalesce(left, lit("")), coalesce(right, lit("")))


def with_fingerprints(docs: DataFrame, ranks: Sequence[int] | None = None) -> DataFrame:
    """Add a ``fingerprint`` column with the digest of ``text``, computing ``ranks`` from ``docs`` if omitted."""
    return docs.withColumn(
        "fingerprint",
        digest(text_or_empty(), compute_rarity_ranks(docs) if ranks is None else ranks),
    )


def with_similarity(
    docs: DataFrame, other_cols: Sequence[str], ranks: Sequence[int] | None = None
) -> DataFrame:
    """Add ``fingerprint``, plus ``NAME_fingerprint`` and a ``near_NAME`` similarity for each of ``other_cols``."""
    ranks = compute_rarity_ranks(docs) if ranks is None else ranks
    digests = {
        f"{name}_fingerprint": digest(text_or_empty(name), ranks) for name in other_cols
    }
    similarities = {
        f"near_{name}": digest_similarity(
            col("fingerprint"), col(f"{name}_fingerprint")
        )
        for name in other_cols
    }
    return with_fingerprints(docs, ranks).withColumns(digests).withColumns(similarities)


def _decode_filters(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def _popcounts(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def _features(
    data: np.ndarray, offsets: np.ndarray, rank_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature, in text order and deduplicated within each text."""
    minimizers = arrays.find_minimizers(
        data,
        offsets,
        lambda chunk: rank_keys.take(compute_entropy_levels(chunk)),
        WINDOW_BYTES,
        NEIGHBOURHOOD,
    )
    window_text_idx, starts = np.hstack(
        [
            np.array([chunk.text, chunk.place])[:, chunk.wins >= MIN_WINS]
            for chunk in minimizers
        ]
    )
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    featureless_idx = np.setdiff1d(np.flatnonzero(np.diff(offsets)), window_text_idx)
    fallback_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
            for i in featureless_idx
        ],
        np.uint64,
    )
    text_idx = np.concatenate([window_text_idx, featureless_idx])
    hashes = np.concatenate(
        [arrays.combine_hashes(windows.view("<i8").T), fallback_hashes.view(np.int64)]
    )
    unique_idx = np.sort(
        np.unique(arrays.combine_hashes([hashes, text_idx]), return_index=True)[1]
    )
    unique_idx = unique_idx[np.argsort(text_idx[unique_idx], kind="stable")]
    return text_idx[unique_idx], hashes[unique_idx]
