"""Prediction monitoring counters and summaries for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    try_divide,
)

from txnrisk.functions.decisions import DEPLOYMENT_THRESHOLD
from txnrisk.functions.features import is_labelled

# Upper bounds of the cumulative probability histogram buckets. A final unbounded bucket counts all predictions.
HISTOGRAM_BOUNDS = (0.01, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 0.95, 0.99)


def aggregate_serving_metrics(
    predictions_df: DataFrame,
    groups: Sequence[str],
    threshold: float = DEPLOYMENT_THRESHOLD,
) -> DataFrame:
    """Aggregate ``fraud_probability`` into one fixed-size row of counters and cumulative bucket counts per group."""
    probability = col("fraud_probability")
    bucket_counts = array(
        *(count_if(probability <= bound) for bound in HISTOGRAM_BOUNDS),
        count(probability),
    )
    return predictions_df.groupBy(*groups).agg(
        bucket_counts.alias("cumulative_counts"),
        count(probability).alias("predictions_total"),
        count_if(probability >= threshold).alias("flags_total"),
        F.sum(probability).alias("probability_sum"),
    )


def histogram_rows(metrics_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Explode the output of ``aggregate_serving_metrics`` into one row per histogram bucket."""
    return metrics_df.select(
        "*", posexplode("cumulative_counts").alias("position", "cumulative_count")
    ).select(
        *groups,
        (col("position") + 1).alias("bucket_no"),
        get(lit(list(HISTOGRAM_BOUNDS)), "position").alias("upper_bound"),
        "cumulative_count",
        "predictions_total",
        "flags_total",
        "probability_sum",
    )


def prediction_summary(
    predictions_df: DataFrame, groups: Sequence[str], label_column: str
) -> DataFrame:
    """Count scored and flagged rows per group, and compute accuracy over the scored rows with a known label."""
    prediction = col("prediction")
    flagged_count = count_if(prediction == 1)
    labelled_count = count_if(prediction.isNotNull() & is_labelled(label_column))
    correct_count = count_if(prediction == col(label_column))
    return predictions_df.groupBy(*groups).agg(
        count("*").alias("total_rows"),
        count(prediction).alias("scored_rows"),
        flagged_count.alias("flagged_rows"),
        try_divide(flagged_count, count(prediction)).alias("flag_rate"),
        labelled_count.alias("labelled_rows"),
        correct_count.alias("correct_rows"),
        try_divide(correct_count, labelled_count).alias("accuracy"),
    )
