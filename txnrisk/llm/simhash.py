"""Near-duplicate detection with SimHash fingerprints and covering LSH, which has no false negatives.

Each bit position is assigned a non-zero binary vector of length ``radius + 1``. For each such vector v, a mask selects
the positions whose vector has an odd dot product with v. Any ``radius`` positions are all orthogonal to some v, so two
fingerprints that differ only in those positions match under that mask (Pagh, "Locality-sensitive hashing without false
negatives", 2016). Oversized buckets are split with new covering masks over the bits in which their members differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    lpad,
    size,
    struct,
)

from txnrisk.llm import arrays
from txnrisk.llm.components import connected_components, to_star_edges
from txnrisk.llm.corpus import (
    document_key,
    select_documents,
    salted_join,
    materialize,
    text_or_empty,
)
from txnrisk.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_SIZE = 1024

_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
# Each additional bit of Hamming distance doubles the number of masks.
_MAX_SUPPORTED_DISTANCE = 8


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed long: the bits set in more than half of the word shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(shingle_size)), strict=False
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return signed masks that keep all bits outside ``free_bits``; any ``radius`` free bits are cleared by some mask."""
    # Assign unit vectors first, so that every mask keeps a free bit whenever there are more than ``radius`` free bits.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    labelled_bits = list(
        zip((bit for bit in range(_BITS) if free_bits >> bit & 1), cycle(vectors))
    )
    inverted_masks = {
        sum(
            1 << bit
            for bit, label in labelled_bits
            if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    }
    return (~np.array(sorted(inverted_masks), np.uint64)).view(np.int64).tolist()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the smallest id in the group), ``doc_key`` and
    ``is_first``, which flags the document with that id. Texts without words have fingerprint 0 and so form one group.
    Null ids sort last. ``bucket_size`` limits how many fingerprints are compared pairwise and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    ship_package(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            values = [
                simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )
    fingerprints = materialize(
        texts.mapInArrow(
            fingerprint_batches, texts.drop("text").schema.add("fingerprint", "long")
        )
    )
    # Exact duplicates share a fingerprint, so deduplicate to search for each one only once.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct("doc_key", "doc_id")).alias("first")
        )
    )
    components = connected_components(
        _find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
        )
    )
    fingerprint_roots = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    fingerprint_roots = materialize(
        fingerprint_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_docs = fingerprint_roots.groupBy("root").agg(
        F.min("first").alias("first")
    )
    labels = salted_join(
        fingerprint_roots.drop("first"), canonical_docs, ["root"], ["fingerprint"]
    )
    return salted_join(fingerprints, labels, ["fingerprint"], ["doc_key"]).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "doc_key",
        (col("first.doc_key") == col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return select_documents(
        docs,
        near_duplicate_groups(docs, shingle_words, max_distance).filter("is_first"),
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), _BITS // 4, "0"))


def _find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return enough edges to connect every pair of distinct fingerprints within Hamming distance ``radius``."""

    @arrow_udf("array<long>")
    def covering_masks_udf(free_bits: pa.Array) -> pa.Array:
        return pa.array(
            [covering_masks(bits, radius) for bits in free_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    # Any bucket above this size varies in more than ``radius`` bits, so each new mask splits it and the loop terminates.
    bucket_size = max(bucket_size, 1 << radius)
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(-1, radius)))
    pending = fingerprints.withColumn("masks", masks)
    final_assignments = []
    while True:
        members = pending.select("fingerprint", explode("masks").alias("mask"))
        members = members.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = members.groupBy("mask", "bucket").agg(
            count("*").alias("size"), varying_bits.alias("free_bits")
        )
        oversized_buckets = bucket_stats.filter(
            (col("size") > bucket_size) & (bit_count("free_bits") > radius)
        )
        oversized_buckets = materialize(
            oversized_buckets.select(
                "mask", "bucket", covering_masks_udf("free_bits").alias("masks")
            )
        )
        if not oversized_buckets.count():
            final_assignments.append(members)
            break
        members = materialize(
            salted_join(
                members, oversized_buckets, ["mask", "bucket"], ["fingerprint"], "left"
            )
        )
        final_assignments.append(members.filter(col("masks").isNull()).drop("masks"))
        pending = members.filter(col("masks").isNotNull())

    def find_edges_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_find_bucket_edges(batch["members"], radius)), ["node", "root"]
            )

    buckets = reduce(DataFrame.unionByName, final_assignments).groupBy("mask", "bucket")
    candidate_buckets = buckets.agg(collect_set("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return candidate_buckets.select("members").mapInArrow(
        find_edges_in_batches, "node long, root long"
    )


def _find_bucket_edges(
    buckets: pa.ListArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each size-bounded bucket and return a spanning forest of those within ``radius``."""
    fingerprints = buckets.flatten().to_numpy()
    bucket_offsets = arrays.sizes_to_offsets(buckets.value_lengths().to_numpy())
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    left = right = np.empty(0, np.int64)
    active_idx, gap = np.arange(len(fingerprints)), 1
    while len(active_idx := active_idx[active_idx + gap < bucket_ends[active_idx]]):
        match_idx = active_idx[
            np.bitwise_count(
                (fingerprints[active_idx] ^ fingerprints[active_idx + gap]).view(
                    np.uint64
                )
            )
            <= radius
        ]
        left = np.append(left, fingerprints[match_idx])
        right = np.append(right, fingerprints[match_idx + gap])
        if len(left) > 2 * len(fingerprints):
            left, right = to_star_edges(left, right)
        gap += 1
    return to_star_edges(left, right)
