"""Read and write transaction CSV files, with or without a key column."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline_outer,
    lit,
    monotonically_increasing_id,
    nullif,
)

from txnrisk.columns import (
    INPUT_NAMES,
    KEY_COLUMN,
    LABEL_COLUMN,
    LABEL_NAME,
    PROCESSED_COLUMNS,
    RAW_COLUMNS,
    RAW_NAMES,
)
from txnrisk.session import materialize
from txnrisk.sources import files
from txnrisk.sources.reports import write_csv
from txnrisk.sources.tables import read_with_schema

_RAW_FIELDS = {**dict.fromkeys(RAW_NAMES, "double"), LABEL_NAME: "int"}

# These options make tasks validate the full header of every file.
_STRICT_HEADER_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "columnPruning": False,
}
_STRICT_VALUE_OPTIONS = {
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from one of the files at ``path``."""
    first_lines = spark.read.text(files.require_path(spark, path, "CSV input")).head(1)
    return next(csv.reader(line.value for line in first_lines), [])


def _read_numbered_lines(
    spark: SparkSession, path: str, header: list[str]
) -> DataFrame:
    """Read each data ``line``, keyed by its zero-based row index across files sorted by path.

    Files are read as text because Spark's CSV reader drops empty lines, which would shift all later indices.
    """
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = (f"_metadata.{name}" for name in split_keys)
    lines = materialize(
        spark.read.text(path).select(
            "value", *metadata_columns, monotonically_increasing_id().alias("serial")
        )
    )
    # One row per file split, which is no more than Spark already holds to plan the scan.
    has_header = col("file_block_start") == 0
    split_stats = lines.groupBy(*split_keys).agg(
        (F.min("serial") + has_header.cast("int")).alias("first_serial"),
        (count("*") - has_header.cast("int")).alias("line_count"),
    )
    split_offset = F.sum("line_count").over(Window.orderBy(*split_keys)) - col(
        "line_count"
    )
    joined_df = lines.join(
        materialize(split_stats.withColumn("lines_before", split_offset)), split_keys
    )
    local_index = col("serial") - col("first_serial")
    for header_line, file_path in (
        joined_df.filter(local_index < 0)
        .groupBy("value")
        .agg(F.min("file_path"))
        .collect()
    ):
        if next(csv.reader([header_line]), []) != header:
            raise ValueError(f"The header of {file_path} differs from {header}")
    return joined_df.filter(local_index >= 0).select(
        (col("lines_before") + local_index).alias(KEY_COLUMN),
        col("value").alias("line"),
    )


def read_by_position(
    spark: SparkSession,
    path: str,
    source_columns: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Read ``source_columns`` as ``output_columns``, with the row index as key and ``Class``, if present, as label.

    Missing columns and malformed lines raise an error. An empty line yields a row of nulls.
    """
    header = _read_header(spark, path)
    if missing := [
        name for name in source_columns or [LABEL_NAME] if name not in header
    ]:
        raise ValueError(
            f"The files at {path} lack the columns {missing}; they have {header}"
        )
    dtypes = {**dict.fromkeys(source_columns, "double"), LABEL_NAME: "int"}
    schema = ", ".join(
        f"{name} {dtypes[name]}" if name in dtypes else f"_{i} string"
        for i, name in enumerate(header)
    )
    fields = from_csv(nullif("line", lit("")), schema, _STRICT_VALUE_OPTIONS)
    parsed_df = _read_numbered_lines(spark, path, header).select(
        KEY_COLUMN, inline_outer(array(fields))
    )
    label = col(LABEL_NAME) if LABEL_NAME in header else lit(None).cast("int")
    return parsed_df.select(KEY_COLUMN, *source_columns, label).toDF(
        KEY_COLUMN, *output_columns, LABEL_COLUMN
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files with the header ``txn_id, Time, V1..V28, Amount, Class``, renaming columns to match the table.

    Files without ``txn_id`` are keyed by row index. Malformed lines raise an error.
    """
    header = _read_header(spark, path)
    fields = {KEY_COLUMN: "bigint", **_RAW_FIELDS}
    if KEY_COLUMN not in header:
        return read_by_position(spark, path, RAW_NAMES, RAW_COLUMNS)
    if header != list(fields):
        raise ValueError(f"Expected the columns {list(fields)} in {path}, got {header}")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    return (
        spark.read.options(**_STRICT_HEADER_OPTIONS, **_STRICT_VALUE_OPTIONS)
        .csv(path, schema)
        .toDF(KEY_COLUMN, *RAW_COLUMNS, LABEL_COLUMN)
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``Class`` column from files without a key column, keyed by row index."""
    return read_by_position(spark, path, (), ())


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read raw transactions from Parquet or, if ``path`` ends in ``.csv``, from CSV with ``batch_id`` set to 0."""
    if not str(path).rstrip("/").endswith(".csv"):
        return read_with_schema(spark, path, "card_transactions")
    return read_raw_csv(spark, path).select(
        KEY_COLUMN, lit(0).cast("bigint").alias("batch_id"), *RAW_COLUMNS, LABEL_COLUMN
    )


def write_raw_csv(transactions: DataFrame, path: str) -> None:
    """Write transactions in the format expected by ``read_raw_csv``, one file per partition."""
    write_csv(
        transactions.select(KEY_COLUMN, *RAW_COLUMNS, LABEL_COLUMN).toDF(
            KEY_COLUMN, *RAW_NAMES, LABEL_NAME
        ),
        path,
    )


def read_processed_csv(
    spark: SparkSession, features_path: str, labels_path: str | None = None
) -> DataFrame:
    """Read the 32 processed features, keyed by row index, and left join an optional label file on that key.

    Rows beyond the last label get a null label.
    """
    features = read_by_position(spark, features_path, INPUT_NAMES, PROCESSED_COLUMNS)
    return (
        features.drop(LABEL_COLUMN).join(
            read_labels(spark, labels_path), KEY_COLUMN, "left"
        )
        if labels_path
        else features
    )
