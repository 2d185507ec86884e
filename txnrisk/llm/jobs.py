"""Batch jobs for the corpus operators. Each job reads and writes Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import (
    decontamination,
    fingerprints,
    language_model,
    licenses,
    main_text,
    packing,
    pii,
    repeats,
    simhash,
    toxicity,
)
from txnrisk.llm.tokens import tokenize_into_chunks
from txnrisk.session import spread
from txnrisk.sources import files
from txnrisk.sources.reports import write_table


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(files.require_path(spark, path, "table")))


def extract_text(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Extract each web page's main content into ``text`` and drop the ``html`` column."""
    return write_table(
        main_text.with_main_text(_read(spark, input_path)).drop("html"), output_path
    )


def drop_toxic(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    categories: Sequence[str],
    rejected: Sequence[str] | None = None,
    threshold: float = toxicity.THRESHOLD,
    max_training_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a classifier chain on the label columns ``categories``, in order, and drop toxic documents.

    A document is dropped if it is flagged for any category in ``rejected``, which defaults to all ``categories``.
    """
    docs = _read(spark, input_path)
    chain = toxicity.fit_chain(
        docs, _read(spark, labels_path), categories, max_training_rows
    )
    return write_table(
        chain.drop_toxic(docs, rejected or categories, threshold), output_path
    )


def drop_near_duplicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per near-duplicate cluster."""
    return write_table(
        simhash.drop_near_duplicates(
            _read(spark, input_path), max_distance=max_distance
        ),
        output_path,
    )


def remove_repeats(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_length: int = repeats.MIN_LENGTH,
) -> DataFrame:
    """Deduplicate long byte substrings, keeping only the first occurrence of each."""
    return write_table(
        repeats.remove_repeats(_read(spark, input_path), min_length), output_path
    )


def decontaminate(
    spark: SparkSession,
    input_path: str,
    benchmark_path: str,
    output_path: str,
    window_words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    docs = _read(spark, input_path)
    benchmark = _read(spark, benchmark_path)
    return write_table(
        decontamination.drop_contaminated(docs, benchmark, window_words), output_path
    )


def mask_personal_data(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_score: float = pii.MIN_SCORE,
) -> DataFrame:
    """Replace personally identifiable information (PII) with placeholders."""
    return write_table(
        pii.mask_pii(_read(spark, input_path), min_score=min_score), output_path
    )


def scan_licenses(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return write_table(licenses.scan_licenses(_read(spark, input_path)), output_path)


def fingerprint(
    spark: SparkSession, input_path: str, output_path: str, ranks_path: str
) -> DataFrame:
    """Write each document's digest. The first run saves rarity ranks to ``ranks_path``, and later runs reuse them."""
    docs = _read(spark, input_path)
    if not files.exists(spark, ranks_path):
        files.write_json(
            spark, ranks_path, {"ranks": fingerprints.compute_rarity_ranks(docs)}
        )
    digests = fingerprints.with_fingerprints(
        docs, files.read_json(spark, ranks_path)["ranks"]
    )
    return write_table(digests.select("doc_id", "fingerprint"), output_path)


def score_text(
    spark: SparkSession,
    input_path: str,
    training_path: str,
    output_path: str,
    order: int = language_model.ORDER,
) -> DataFrame:
    """Fit an n-gram model on the training documents and compute each input document's log10 probability."""
    model = language_model.fit(_read(spark, training_path), order)
    return write_table(model.score(_read(spark, input_path)), output_path)


def pack(
    spark: SparkSession,
    input_path: str,
    tokenizer_path: str,
    output_path: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_TOKENS,
    word_wise: bool = False,
) -> DataFrame:
    """Tokenize documents into chunks and write each chunk's token IDs and position in a packed training sequence."""
    chunks = tokenize_into_chunks(
        _read(spark, input_path), tokenizer_path, end_id, capacity, word_wise
    )
    return write_table(packing.pack(chunks, capacity), output_path)


JOBS = {
    "extract-text": extract_text,
    "drop-toxic": drop_toxic,
    "drop-near-duplicates": drop_near_duplicates,
    "remove-repeats": remove_repeats,
    "decontaminate": decontaminate,
    "mask-personal-data": mask_personal_data,
    "scan-licenses": scan_licenses,
    "fingerprint": fingerprint,
    "score-text": score_text,
    "pack": pack,
}
