"""Shared DataFrame helpers for the corpus operators: document keys, materialization and skew-resistant joins."""

from __future__ import annotations

import math
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from txnrisk.session import new_scratch_path, get_shared_folder, get_min_parallelism
from txnrisk.sources import files

MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes wide, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": False}

# Per-session stack of config values, so the last concurrent writer to finish restores the original setting.
_saved_settings: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_writers_lock = threading.Lock()


def text_or_empty(name: str = "text") -> Column:
    """Cast the column ``name`` to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Build the key that identifies and sorts documents: the ID (nulls last), then a hash of the text.

    Rows with the same ID but different text are distinct documents. Rows that match on both are duplicates.
    """
    return struct(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key matches no ``doc_key`` in ``excluded_keys``."""
    key = unique_column_name(docs, "doc_key")
    return docs.join(
        excluded_keys.select(col("doc_key").alias(key)),
        document_key() == col(key),
        "left_anti",
    )


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key matches a ``doc_key`` in ``doc_keys``, deduplicated by key."""
    key = unique_column_name(docs, "doc_key")
    matched = docs.withColumn(key, document_key()).join(
        doc_keys.select(col("doc_key").alias(key)), key, "left_semi"
    )
    return matched.dropDuplicates([key]).drop(key)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files as soon as it completes, since they are never reused."""
    with _writers_lock:
        settings = _saved_settings.setdefault(spark, [])
        settings.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writers_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, settings.pop())


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder for intermediate results, and delete it on exit."""
    folder = new_scratch_path(spark, "steps")
    try:
        yield folder
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _new_table_path(spark: SparkSession, folder: str | None) -> str:
    return files.join_path(
        folder or get_shared_folder(spark), f"corpus-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = _new_table_path(df.sparkSession, folder)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed_table(
    spark: SparkSession, key: str, buckets: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends already-compressed rows to a new bucketed table and returns the full table.

    Grouping the table by ``key`` needs no shuffle. On exit, it is dropped from the catalog but its files are retained.
    """
    name = f"corpus_{uuid.uuid4().hex}"
    options = (
        _PARQUET_OPTIONS
        | _UNCOMPRESSED_OPTIONS
        | {"path": _new_table_path(spark, None)}
    )
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    def append(df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(spark):
            df.write.bucketBy(buckets, key).saveAsTable(
                name, "parquet", "append", **options
            )
        return spark.table(name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def compute_num_groups(spark: SparkSession, total: int, group_size: int) -> int:
    """Return how many groups of ``group_size`` cover ``total`` items, with at least one group per core."""
    return max(math.ceil(total / group_size), spark.sparkContext.defaultParallelism)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup_df`` on ``join_keys`` when neither side is small enough to broadcast.

    Rows are salted with a hash of ``salt_cols``. Each lookup row is replicated only for the salts that occur with its
    key, so hot keys are distributed across tasks without inflating the other keys. ``df`` is read twice.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(*salt_cols), lit(get_min_parallelism(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], how).drop("salt")
