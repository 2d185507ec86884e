"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document contains the
window if enough shingles align. When m of n shingles must match, any n - m + 1 of them include a match, so only a
*prefix* of that many rarest shingles is joined. Length and position filters then locate each candidate, which is
verified against the actual words. Documents are never shuffled, only the few shingles that pass a fixed-size bitmap
filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
)

from txnrisk.llm import arrays
from txnrisk.llm.corpus import (
    document_key,
    salted_join,
    materialize,
    text_or_empty,
    exclude_documents,
)
from txnrisk.session import broadcast_state, ship_package

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Cap the filter at 64 MB. Saturating it sends more false positives to the join but never causes false negatives.
MAX_FILTER_BITS = 1 << 29
FILTER_BITS_PER_SHINGLE = 1 << 12
PROBES_PER_BATCH = 1 << 15

_PROBE_SCHEMA = "n_words long, shingle long, position long, context_start long, context array<string>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find every span where a document contains ``window_words`` consecutive words of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A shorter item (``item_id``,
    ``text``) forms a single window, and an item with no words matches nothing. ``min_containment`` is the fraction
    of a window's shingles that must match at the same offset; 1 requires an exact match.

    Returns ``doc_id``, ``doc_key``, ``n_words``, ``hit_words`` (sorted positions of the words covered by any match),
    ``item_ids`` (distinct and sorted; items with a null ID still match but are not listed) and ``contaminated``.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment above 0 and at most 1"
        )
    ship_package(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )
    windows = _build_benchmark_windows(benchmark, window_words)
    shingles = materialize(_explode_shingles(windows.select("window").distinct()))
    sizes = [
        size
        for (size,) in shingles.select(least(F.size("window"), lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]

    frequencies = _count_corpus_shingles(
        texts, sizes, _broadcast_bitmap_filter(shingles)
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("frequency"), "offset")
    )
    prefix_size = _shingle_count() - _required_matches(min_containment) + 1
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "in_prefix", rarity_rank <= prefix_size
    )
    # Shingles absent from the corpus count toward the prefix size but can never match, so drop them after ranking.
    prefixes = materialize(
        ranked.filter("in_prefix AND frequency > 0").select(
            "shingle", "offset", "window"
        )
    )

    probe_rows = materialize(
        _build_probe_rows(
            texts, sizes, _broadcast_bitmap_filter(prefixes), window_words
        )
    )
    shingle_probes = probe_rows.filter(col("shingle").isNotNull()).drop("doc_id")
    start = col("position") - col("offset")
    candidate = F.slice(
        "context", greatest(start - col("context_start"), lit(0)) + 1, F.size("window")
    )
    matches = materialize(
        salted_join(shingle_probes, prefixes, ["shingle"], ["doc_key", "position"])
        .filter((start >= 0) & (start + F.size("window") <= col("n_words")))
        .filter(_contains_window(candidate, min_containment))
        .select("doc_key", start.alias("start"), "window")
    )
    hit_position = explode(
        sequence("start", col("start") + F.size("window") - 1)
    ).alias("word")
    hits = (
        matches.select("doc_key", hit_position)
        .groupBy("doc_key")
        .agg(collect_set("word").alias("hit_words"))
    )
    # Deduplicate first so a repeated window is joined to its items only once per document.
    matched_items = salted_join(
        matches.select("doc_key", "window").distinct(), windows, ["window"], ["doc_key"]
    )
    hits = hits.join(
        matched_items.groupBy("doc_key").agg(collect_set("item_id").alias("item_ids")),
        "doc_key",
    )
    word_counts = probe_rows.filter(col("shingle").isNull())
    return word_counts.join(hits, "doc_key", "left").select(
        "doc_id",
        "doc_key",
        "n_words",
        sort_array(coalesce("hit_words", array())).alias("hit_words"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns of ``docs``."""
    return exclude_documents(
        docs,
        find_benchmark_overlap(docs, benchmark, window_words).filter("contaminated"),
    )


def _shingle_count() -> Column:
    return greatest(F.size("window") - SHINGLE_WORDS + 1, lit(1))


def _required_matches(min_containment: float) -> Column:
    return greatest(ceil(_shingle_count() * min_containment - 1e-9), lit(1))


def _contains_window(candidate: Column, min_containment: float) -> Column:
    """Check whether enough shingles of ``window`` occur at the same offset in the word array ``candidate``."""
    if min_containment == 1:
        return candidate == col("window")
    size = least(F.size("window"), lit(SHINGLE_WORDS))
    starts = sequence(lit(1), _shingle_count())
    matching = F.filter(
        starts,
        lambda start: F.slice("window", start, size) == F.slice(candidate, start, size),
    )
    return F.size(matching) >= _required_matches(min_containment)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows and return the distinct pairs of ``item_id`` and ``window`` (a word array)."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, arrays.SLICE_BYTES // window_words):
            words = arrays.split_words(batch["text"], arrays.ALPHANUMERIC_TRANSLATION)
            lengths = np.diff(words.bounds)
            counts = np.maximum(lengths - window_words + 1, lengths > 0)
            item_idx = arrays.offsets_to_segment_ids(arrays.sizes_to_offsets(counts))
            windows = _extract_phrases(
                words,
                arrays.ranges(words.bounds[:-1], counts),
                np.minimum(lengths, window_words)[item_idx],
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item_idx), "window": windows}
            )

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, window array<string>"
    return materialize(items.mapInArrow(split_items, schema).distinct())


def _extract_phrases(
    words: arrays.TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    phrase_words = words.vocabulary.take(words.codes[arrays.ranges(starts, sizes)])
    return arrays.to_list_array(
        arrays.sizes_to_offsets(sizes), phrase_words.cast(pa.string())
    )


def _hash_shingles(
    words: arrays.TokenizedTexts, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the shingle hash at every word position. Trailing shingles cross into the next text."""
    hashes = np.pad(
        arrays.hash_words(words.vocabulary)[words.codes], (0, SHINGLE_WORDS)
    )
    for size in sizes:
        yield size, arrays.combine_hashes(
            hashes[offset : offset + len(words.codes)] for offset in range(size)
        )


def _explode_shingles(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per shingle. A window shorter than ``SHINGLE_WORDS`` is a single shingle."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["window"].value_lengths().to_numpy()
            encoded = batch["window"].flatten().dictionary_encode()
            words = arrays.TokenizedTexts(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                arrays.sizes_to_offsets(lengths),
            )
            for size, hashes in _hash_shingles(words, range(1, SHINGLE_WORDS + 1)):
                counts = np.where(
                    np.minimum(lengths, SHINGLE_WORDS) == size, lengths - size + 1, 0
                )
                window_idx = arrays.offsets_to_segment_ids(
                    arrays.sizes_to_offsets(counts)
                )
                starts = arrays.ranges(words.bounds[:-1], counts)
                offsets = starts - words.bounds[window_idx]
                yield pa.record_batch(
                    [batch["window"].take(window_idx), offsets, hashes[starts]],
                    column_names,
                )

    column_names = ["window", "offset", "shingle"]
    return windows.mapInArrow(
        hash_windows, "window array<string>, offset long, shingle long"
    )


def _broadcast_bitmap_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a bounded-size bitmap with a bit set for every shingle."""
    num_bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_SHINGLE << shingles.count().bit_length()
    )
    slot = col("shingle").bitwiseAND(num_bits - 1)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap_words = (
        shingles.groupBy(shiftright(slot, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return broadcast_state(shingles.sparkSession, bitmap.view(np.uint8))


def _filter_shingles(
    words: arrays.TokenizedTexts, sizes: Sequence[int], bitmap: np.ndarray
) -> np.ndarray:
    """Return the text index, start position and hash of each shingle that passes the filter, sorted by position.

    Shingles that cross a text boundary are excluded.
    """
    candidates = [np.empty((3, 0), np.int64)]
    for size, hashes in _hash_shingles(words, sizes):
        slots = hashes & (8 * len(bitmap) - 1)
        starts = np.flatnonzero(bitmap[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1)
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        candidates.append(
            np.vstack([text_idx, starts, hashes[starts]])[
                :, starts + size <= words.bounds[text_idx + 1]
            ]
        )
    candidates = np.hstack(candidates)
    return candidates[:, np.argsort(candidates[1], kind="stable")]


def _count_corpus_shingles(
    texts: DataFrame, sizes: Sequence[int], bitmap: Broadcast
) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.split_words(batch["text"], arrays.ALPHANUMERIC_TRANSLATION)
            shingles, counts = np.unique(
                _filter_shingles(words, sizes, bitmap.value)[2], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "frequency": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_probe_rows(
    texts: DataFrame, sizes: Sequence[int], bitmap: Broadcast, window_words: int
) -> DataFrame:
    """Emit one row per shingle that passes the filter, with enough context to verify any window containing it.

    Each document also gets one row with a null shingle that records only its word count.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.split_words(batch["text"], arrays.ALPHANUMERIC_TRANSLATION)
            word_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            column_names = [
                *word_counts.column_names,
                "shingle",
                "position",
                "context_start",
                "context",
            ]
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (*[pa.int64()] * 3, pa.list_(pa.string()))
            ]
            yield pa.record_batch([*word_counts.columns, *null_columns], column_names)
            candidates = _filter_shingles(words, sizes, bitmap.value)
            for start in range(0, candidates.shape[1], PROBES_PER_BATCH):
                text_idx, position, shingle = candidates[
                    :, start : start + PROBES_PER_BATCH
                ]
                text_start = words.bounds[text_idx]
                context_start = np.maximum(position - window_words + 1, text_start)
                context = _extract_phrases(
                    words,
                    context_start,
                    np.minimum(position + window_words, words.bounds[text_idx + 1])
                    - context_start,
                )
                probe_columns = [
                    shingle,
                    position - text_start,
                    context_start - text_start,
                    context,
                ]
                yield pa.record_batch(
                    [*word_counts.take(text_idx).columns, *probe_columns], column_names
                )

    return texts.mapInArrow(
        generate_probes, f"{texts.drop('text').schema.toDDL()}, {_PROBE_SCHEMA}"
    )
