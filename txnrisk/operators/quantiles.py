"""Exact and approximate quantiles of a ``value`` column, by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    when,
)

from txnrisk.functions.numbers import INFINITY
from txnrisk.operators.positions import running_totals
from txnrisk.operators.relational import join_group_summary
from txnrisk.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY; the bracket margin is four times that.
SKETCH_ACCURACY = 2000
BRACKET_MARGIN = 4 / SKETCH_ACCURACY
MIN_ROWS_TO_BRACKET = 2 * SKETCH_ACCURACY


def _bracketed_counts(
    df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Count each distinct value in a bracket around each requested quantile.

    Other values are collapsed into the upper bound of the preceding bracket, or negative infinity if there is none.
    This preserves every rank inside a bracket while keeping 99% of the values out of the shuffle.
    """
    bracket_probabilities = [
        min(1.0, max(0.0, probability + sign * BRACKET_MARGIN))
        for probability in sorted(probabilities)
        for sign in (-1, 1)
    ]
    sketches_df = df.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        percentile_approx("value", bracket_probabilities, SKETCH_ACCURACY).alias(
            "ends"
        ),
    )
    value = col("value")
    previous_high = lit(-INFINITY)
    collapsed_value = when(col("value_count") < MIN_ROWS_TO_BRACKET, value)
    for bracket in range(len(probabilities)):
        low = col("ends")[2 * bracket]
        high = col("ends")[2 * bracket + 1]
        collapsed_value = collapsed_value.when(value < low, previous_high).when(
            value <= high, value
        )
        previous_high = high
    return (
        join_group_summary(df, sketches_df, group_cols)
        .groupBy(
            *group_cols,
            "value_count",
            collapsed_value.otherwise(previous_high).alias("value"),
        )
        .agg(count("*").alias("repeats"))
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("value_count") - 1) * probability
    lower = F.min(when(col("reached") > floor(position), col("value")))
    upper = F.min(when(col("reached") > ceil(position), col("value")))
    return lower + (upper - lower) * (position - floor(position))


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, interpolated at rank ``probability * (n - 1)``.

    Unlike Spark's ``percentile``, this does not buffer all of a group's distinct values in one task.
    """
    counts_df = materialize(
        _bracketed_counts(df, group_cols, list(probabilities.values()))
    )
    return (
        running_totals(counts_df, group_cols, "value", {"reached": col("repeats")})
        .groupBy(*group_cols, "value_count")
        .agg(
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
        .drop("value_count")
    )


def approximate_quantiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute one ``estimate`` per group and ``percent`` in a single pass, with a rank error of at most 0.05%."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select(*group_cols, "value_count", inline(arrays_zip("percent", "estimate")))
    )
