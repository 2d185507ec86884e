"""Predefined queries that run the corpus operators on a directory of tables, called as ``query(spark, data_dir)``.

Each returns a compact report, with long texts and lists summarized as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from txnrisk.llm import (
    decontamination,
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
from txnrisk.sources.tables import table_path

# Label columns in classifier chain prediction order, and the categories that cause a document to be rejected.
LABEL_CHAIN = ("quality", "toxic")
REJECTED_CATEGORIES = ("toxic",)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(
        files.require_path(spark, table_path(data_dir, name), f"{name} table")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    overlap_df = decontamination.find_benchmark_overlap(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit the classifier chain on the labelled documents."""
    return toxicity.fit_chain(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        LABEL_CHAIN,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for every label, and whether it is rejected as toxic."""
    scored_df = fit_toxicity_chain(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        toxicity.any_meets_threshold(col("probabilities"), REJECTED_CATEGORIES).alias(
            "toxic"
        ),
        *(
            col("probabilities")[label].alias(f"{label}_probability")
            for label in reversed(LABEL_CHAIN)
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their strictest terms, and the matching sentence ids."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_join("sentence_ids", ",").alias("sentence_ids"),
        array_join("unmatched_ids", ",").alias("unmatched_ids"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating 100-byte substrings, keeping each first occurrence."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, along with all its PII spans."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("top_score"),
    )


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the chunks into 2,048-token sequences, replacing token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_into_chunks(
        docs_df,
        tokenizer_path,
        END_OF_DOCUMENT,
        packing.SEQUENCE_TOKENS,
        word_wise=True,
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using the minimum bin slack heuristic."""
    return pack_documents(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        simhash.as_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 of the documents held out."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(False))
    corpus = language_model.encode(
        _read_documents(spark, data_dir), training=~is_held_out
    )
    model = language_model.fit(corpus)
    return model.score(corpus).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("add_one_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = main_text.with_main_text(spread(read_table(spark, data_dir, "pages")))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
