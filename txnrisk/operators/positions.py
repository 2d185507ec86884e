"""Running totals and row positions over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, when

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN
from txnrisk.functions.numbers import INFINITY
from txnrisk.session import get_min_parallelism

RANGES_PER_TASK = 4


def _with_range_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``range_no``, which splits the rows into roughly equal-sized buckets in ascending ``order_col`` order."""
    num_buckets = RANGES_PER_TASK * get_min_parallelism(df.sparkSession)
    boundaries = df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-INFINITY, 0.0, *boundaries, INFINITY})
    return Bucketizer(
        splits=splits, inputCol=order_col, outputCol="range_no", handleInvalid="keep"
    ).transform(df)


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, totals: dict[str, Column]
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each named expression in ``totals``.

    ``order_col`` must be numeric, non-null and unique within a group. A plain window would sort a
    whole group in one task. Instead, rows are bucketed by range, and each bucket starts with an extra
    offset row holding the sum of the preceding buckets. ``df`` is read three times, so it should be a
    scan or materialized.
    """
    bucketed_df = _with_range_buckets(df, order_col).withColumns(totals)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "range_no")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(preceding_window) for name in totals})
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "range_no")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in totals})
        .filter(col(order_col).isNotNull())
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add zero-based positions in key order: ``row_pos`` among all rows and ``fraud_pos`` among fraud rows."""
    is_fraud = col(LABEL_COLUMN).eqNullSafe(1)
    counts_df = running_totals(
        df, [], KEY_COLUMN, {"row_pos": lit(1), "fraud_pos": is_fraud.cast("int")}
    )
    return counts_df.withColumns(
        {
            "row_pos": col("row_pos") - 1,
            "fraud_pos": when(is_fraud, col("fraud_pos") - 1),
        }
    )


def row_at(df: DataFrame, position: int, frauds_only: bool = False) -> DataFrame:
    """Return the row at ``position`` in key order, optionally counting only fraud rows. Only keys are sorted."""
    positions_df = with_positions(df.select(KEY_COLUMN, LABEL_COLUMN))
    return df.join(
        positions_df.filter(col("fraud_pos" if frauds_only else "row_pos") == position),
        KEY_COLUMN,
        "left_semi",
    )
