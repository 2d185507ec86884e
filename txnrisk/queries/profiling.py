"""Data profiling queries over raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from txnrisk.columns import LABEL_COLUMN, RAW_COLUMNS, V_COLUMNS
from txnrisk.functions.features import is_labelled
from txnrisk.functions.numbers import finite_or_null
from txnrisk.operators import correlation, profile
from txnrisk.operators.quantiles import approximate_quantiles
from txnrisk.operators.rows import (
    DERIVED_COLUMNS,
    columns_with_prefix,
    with_derived_features,
)
from txnrisk.plans import profiling
from txnrisk.plans.profiling import CORRELATED_COLUMNS, DATA_COLUMNS
from txnrisk.session import new_scratch_path, spread
from txnrisk.sources.tables import read_table, table_path

REPORTED_FEATURES = 10


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, amount and correlation reports, with one row per statistic."""
    input_path = table_path(data_dir, "card_transactions")
    return profiling.profile_transactions(
        spark, input_path, new_scratch_path(spark, "profile")
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its counts of missing and non-missing values."""
    return profile.column_overview(_read_transactions(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each data column."""
    return profile.describe_columns(
        spread(_read_transactions(spark, data_dir), reused=True), DATA_COLUMNS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per feature and class in a single pass."""
    labelled_df = spread(_read_transactions(spark, data_dir)).filter(is_labelled())
    unpivoted_df = profile.unpivot_columns(
        labelled_df, RAW_COLUMNS, [LABEL_COLUMN]
    ).filter(col("value").isNotNull())
    return approximate_quantiles(
        unpivoted_df, [LABEL_COLUMN, "column_no"], [25, 50, 75]
    ).select(
        LABEL_COLUMN,
        profile.lookup_column_name(RAW_COLUMNS).alias("column_name"),
        "percent",
        "value_count",
        "estimate",
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions, comparing all data columns."""
    return profile.duplicate_count(_read_transactions(spark, data_dir), DATA_COLUMNS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and percentage for each label value."""
    return profile.class_distribution(_read_transactions(spark, data_dir)).drop(
        "group_rows"
    )


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of ``amount`` per label value."""
    return profile.describe_by_class(_read_transactions(spark, data_dir), "amount")


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of ``amount`` and ``log_amount``, using a separate range for each class."""
    histograms = profile.class_histograms(
        with_derived_features(_read_transactions(spark, data_dir)),
        ["amount", "log_amount"],
    )
    return histograms.select(
        LABEL_COLUMN,
        col("feature").alias("measure"),
        "bin_no",
        "range_low",
        "bin_width",
        "row_count",
    )


def amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of ``amount`` for each class."""
    labelled_df = _read_transactions(spark, data_dir).filter(is_labelled())
    return profile.boxplots(
        labelled_df.select(LABEL_COLUMN, finite_or_null("amount").alias("value")),
        [LABEL_COLUMN],
    )


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and fraud rate per hour."""
    return profile.hourly_fraud_profile(_read_transactions(spark, data_dir))


def class_mean_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the anonymised features by the absolute difference between their class means."""
    transactions = _read_transactions(spark, data_dir)
    return profile.class_mean_differences(
        transactions, columns_with_prefix(transactions, "v")
    )


def top_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density histograms for the eight features with the greatest class separation."""
    return profile.top_feature_histograms(
        _read_transactions(spark, data_dir), V_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns, ranked within each column."""
    transactions = with_derived_features(spread(_read_transactions(spark, data_dir)))
    return correlation.correlation_matrix(transactions, CORRELATED_COLUMNS)


def extreme_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten columns by correlation with the label."""
    correlations = profile.label_correlations(
        with_derived_features(_read_transactions(spark, data_dir)), CORRELATED_COLUMNS
    )
    return correlations.filter(least("high_rank", "low_rank") <= REPORTED_FEATURES)


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's bias-corrected skewness, with ascending and descending ranks."""
    transactions = with_derived_features(_read_transactions(spark, data_dir))
    return profile.skewness_profile(transactions, [*RAW_COLUMNS, *DERIVED_COLUMNS])
