"""Filter, enrich and join transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN
from txnrisk.functions.features import (
    day_of,
    hour_of,
    is_complete,
    is_incomplete,
    is_labelled,
    log_amount,
)
from txnrisk.functions.numbers import finite_or_null
from txnrisk.operators.relational import top_n_per_group

DERIVED_COLUMNS = ("log_amount", "hour", "day")
PREVIEW_ROWS = 100


def filter_valid_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return the transactions that are valid for training: complete and labelled as fraud or legitimate."""
    return transactions_df.filter(is_complete() & is_labelled())


def filter_invalid_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return the incomplete or unlabelled transactions, with the rejection ``reason``."""
    reason = when(is_incomplete(), "incomplete").when(~is_labelled(), "unlabelled")
    return transactions_df.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )


def filter_by_class(df: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given label: fraud (1) or legitimate (0)."""
    return df.filter(col(LABEL_COLUMN) == label)


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def with_derived_features(transactions_df: DataFrame) -> DataFrame:
    """Add ``log_amount``, ``hour`` and ``day``; each is null where its input is not finite."""
    seconds = finite_or_null("time_s")
    derived_cols = (
        log_amount(finite_or_null("amount")),
        hour_of(seconds),
        day_of(seconds),
    )
    return transactions_df.withColumns(
        dict(zip(DERIVED_COLUMNS, derived_cols, strict=True))
    )


def separate_labels(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a features DataFrame and a labels DataFrame. Both keep the key column."""
    return df.drop(LABEL_COLUMN), df.select(KEY_COLUMN, LABEL_COLUMN)


def join_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left-join the labels as ``actual_class``, which is null for rows without a known label."""
    return df.join(
        labels_df.select(KEY_COLUMN, col(LABEL_COLUMN).alias("actual_class")),
        KEY_COLUMN,
        "left",
    )


def preview_groups(df: DataFrame, group_col: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return each group's first ``n`` rows by key, with a 0-based ``row_no`` and the group size as ``group_rows``."""
    group_sizes_df = df.groupBy(group_col).agg(count("*").alias("group_rows"))
    preview_df = top_n_per_group(df, [group_col], [KEY_COLUMN], n, "row_no")
    return preview_df.withColumn("row_no", col("row_no") - 1).join(
        group_sizes_df, group_col
    )
