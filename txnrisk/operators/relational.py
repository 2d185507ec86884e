"""Skew-tolerant join and ranking helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from txnrisk.session import materialize, get_min_parallelism

BROADCAST_JOIN_ROWS = 20_000
BROADCAST_JOIN_BYTES = 32 << 20
MAX_SALTS = 256

# Round to this many decimals before ranking so that floating-point noise does not break ties.
RANK_DECIMALS = 9


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Catalyst does not inline them into downstream filters."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_JOIN_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to a summary that has one row per group.

    The summary's size is checked first. A small summary is broadcast. A large one is replicated
    for a salted shuffle join, which distributes the rows of a hot key across many tasks.
    """
    spark = df.sparkSession
    summary_head = summary_df.limit(BROADCAST_JOIN_ROWS + 1).toArrow()
    if (
        len(summary_head) <= BROADCAST_JOIN_ROWS
        and summary_head.nbytes <= broadcast_bytes
    ):
        return df.join(
            broadcast(spark.createDataFrame(summary_head, summary_df.schema)),
            list(join_keys),
        )
    num_salts = min(get_min_parallelism(spark), MAX_SALTS)
    # Even duplicate rows get different salts. Salts depend on row order, so materialize them before the shuffle.
    salted_df = materialize(
        df.withColumn("salt", monotonically_increasing_id() % num_salts)
    )
    salted_summary_df = summary_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(salted_summary_df, [*join_keys, "salt"]).drop("salt")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based row number.

    When ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every
    task before the shuffle, which reduces the data shuffled for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(col(row_number_col) <= n)


def with_row_number(
    report_df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number to a small report, such as one with a row per model or per column."""
    return report_df.withColumn(
        row_number_col, F.row_number().over(Window.orderBy(*order_by))
    )


def with_extreme_ranks(
    report_df: DataFrame,
    metric_col: str,
    tie_break_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank the non-null metrics of a per-column report descending (``high_rank``) and ascending (``low_rank``)."""
    rounded_metric = F.round(metric_col, RANK_DECIMALS)

    def rank_by(order_by: Column) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(order_by, tie_break_col)
        return when(rounded_metric.isNotNull(), F.row_number().over(window))

    return report_df.withColumns(
        {
            "high_rank": rank_by(rounded_metric.desc_nulls_last()),
            "low_rank": rank_by(rounded_metric.asc_nulls_last()),
        }
    )
