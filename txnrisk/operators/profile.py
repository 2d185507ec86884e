"""Exploratory statistics for a labelled table. Non-finite values are ignored unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from txnrisk.columns import LABEL_COLUMN
from txnrisk.functions.features import hour_of, is_labelled, assemble_vector
from txnrisk.functions.numbers import finite_or_null, is_finite, percentage
from txnrisk.operators.quantiles import QUARTILES, exact_quantiles
from txnrisk.operators.relational import (
    join_group_summary,
    with_extreme_ranks,
    with_row_number,
)

HISTOGRAM_BINS = 100
WHISKER_IQR_MULTIPLIER = 1.5
WHISKER_TOLERANCE = 1e-9


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``column_no`` is the index in ``columns``, and ``value`` is null unless finite."""
    long_df = df.select(
        *id_cols, posexplode(assemble_vector(columns)).alias("column_no", "value")
    )
    return long_df.withColumn("value", finite_or_null("value"))


def lookup_column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` from ``unpivot_columns`` back to its column name."""
    return lit(list(columns))[col("column_no")]


def column_overview(df: DataFrame) -> DataFrame:
    """Report each column's type and its counts of present and missing values. Null and NaN count as missing."""

    def build_missing_count_sql(name: str, dtype: str) -> str:
        return f"count_if(`{name}` IS NULL" + (
            f" OR isnan(`{name}`))" if dtype in ("float", "double") else ")"
        )

    missing_counts = expr(
        "array({})".format(
            ", ".join(build_missing_count_sql(*field) for field in df.dtypes)
        )
    )
    counts_df = df.agg(
        F.count("*").alias("row_count"), missing_counts.alias("missing")
    ).select("row_count", posexplode("missing").alias("column_no", "missing_count"))
    return with_row_number(counts_df, [desc("missing_count"), "column_no"]).select(
        lookup_column_name(df.columns).alias("column_name"),
        "column_no",
        lookup_column_name([dtype for _, dtype in df.dtypes]).alias("data_type"),
        "row_count",
        (col("row_count") - col("missing_count")).alias("present_count"),
        "missing_count",
        percentage("missing_count", "row_count").alias("missing_percentage"),
        when(col("missing_count") > 0, col("place")).alias("missing_rank"),
    )


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of non-null ``value`` per group."""
    stats_df = df.groupBy(*group_cols).agg(
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles_df = exact_quantiles(
        df.filter(col("value").isNotNull()), group_cols, QUARTILES
    )
    return stats_df.join(quartiles_df, list(group_cols), "left").select(
        *group_cols, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _ensure_row_per_column(report_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure the report has a row for every column, even if the input table was empty."""
    column_numbers_df = report_df.sparkSession.range(0, len(columns), 1, 1).select(
        col("id").cast("int").alias("column_no")
    )
    complete_df = column_numbers_df.join(report_df, "column_no", "left")
    return (
        complete_df.fillna(0, ["value_count"])
        if "value_count" in report_df.columns
        else complete_df
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``describe`` statistics for each of the named columns."""
    report_df = _ensure_row_per_column(
        describe(unpivot_columns(df, columns), ["column_no"]), columns
    )
    return report_df.select(
        lookup_column_name(columns).alias("column_name"),
        *report_df.drop("column_no").columns,
    )


def describe_by_class(df: DataFrame, column: str) -> DataFrame:
    """Compute ``describe`` statistics for one column, grouped by label."""
    values_df = df.filter(col(LABEL_COLUMN).isNotNull()).select(
        LABEL_COLUMN, finite_or_null(column).alias("value")
    )
    return describe(values_df, [LABEL_COLUMN])


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicate rows, comparing all of the numeric ``columns``. Null and NaN are treated as equal."""
    normalized_df = df.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    return (
        normalized_df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("row_count"),
            F.count("*").alias("distinct_count"),
        )
        .withColumn("duplicate_count", col("row_count") - col("distinct_count"))
        .withColumn("duplicate_percentage", percentage("duplicate_count", "row_count"))
    )


def class_distribution(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each label's ``row_count`` and ``percentage`` of the group's labelled rows (``group_rows``)."""
    return (
        df.filter(col(LABEL_COLUMN).isNotNull())
        .groupBy(*group_cols, LABEL_COLUMN)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "group_rows", F.sum("row_count").over(Window.partitionBy(*group_cols))
        )
        .withColumn("percentage", percentage("row_count", "group_rows"))
    )


def histograms(
    df: DataFrame, group_cols: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's ``value`` in equal-width bins over the group's own range, including empty bins.

    A zero-width range is padded by 0.5 on both sides. ``density`` integrates to 1 in each group.
    """
    df = df.filter(col("value").isNotNull())
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = df.groupBy(*group_cols).agg(
        (F.min("value") - padding).alias("range_low"),
        (F.max("value") + padding).alias("range_high"),
    )
    span = col("range_high") - col("range_low")
    bin_no = least(
        floor(try_divide(col("value") - col("range_low"), span) * bins), lit(bins - 1)
    )
    bin_counts_df = (
        join_group_summary(df, ranges_df, group_cols)
        .groupBy(
            *group_cols,
            "range_low",
            (span / bins).alias("bin_width"),
            bin_no.cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*group_cols, "range_low", "bin_width")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("filled"),
            F.sum("count").alias("value_count"),
        )
    )
    row_count = coalesce(try_element_at("filled", "bin_no"), lit(0))
    return bin_counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *group_cols,
        "bin_no",
        "range_low",
        "bin_width",
        row_count.alias("row_count"),
        try_divide(row_count, col("value_count") * col("bin_width")).alias("density"),
    )


def boxplots(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers (the furthest values within 1.5 IQR of the box) and outlier count."""
    df = df.filter(col("value").isNotNull())
    quartiles_df = exact_quantiles(
        df, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_low_outlier = value < q1 - max_whisker_length - WHISKER_TOLERANCE
    is_high_outlier = value > q3 + max_whisker_length + WHISKER_TOLERANCE
    return (
        join_group_summary(df, quartiles_df, group_cols)
        .groupBy(*group_cols, "q1", "median", "q3")
        .agg(
            F.count("*").alias("value_count"),
            least(F.min(when(~is_low_outlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, value)), q3).alias("whisker_high"),
            count_if(is_low_outlier | is_high_outlier).alias("outlier_count"),
        )
        .select(
            *group_cols,
            "value_count",
            "whisker_low",
            "q1",
            "median",
            "q3",
            "whisker_high",
            "outlier_count",
        )
    )


def hourly_fraud_profile(transactions_df: DataFrame) -> DataFrame:
    """Compute class counts and fraud rate by hour of day, across all days."""
    return (
        transactions_df.filter(is_labelled() & is_finite("time_s"))
        .groupBy(hour_of(col("time_s")).cast("int").alias("hour"))
        .agg(
            count_if(col(LABEL_COLUMN) == 0).alias("non_fraud_count"),
            F.sum(LABEL_COLUMN).alias("fraud_count"),
            percentage(F.sum(LABEL_COLUMN), F.count("*")).alias("fraud_percentage"),
        )
    )


def class_mean_differences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean per class, with ``gap_rank`` 1 for the largest absolute difference."""
    means_df = (
        unpivot_columns(df.filter(is_labelled()), columns, [LABEL_COLUMN])
        .groupBy("column_no")
        .agg(
            avg(when(col(LABEL_COLUMN) == 0, col("value"))).alias("non_fraud_mean"),
            avg(when(col(LABEL_COLUMN) == 1, col("value"))).alias("fraud_mean"),
        )
        .withColumn(
            "absolute_difference", F.abs(col("fraud_mean") - col("non_fraud_mean"))
        )
    )
    order_by = [desc_nulls_last("absolute_difference"), "column_no"]
    return with_row_number(
        _ensure_row_per_column(means_df, columns), order_by, "gap_rank"
    ).select(
        lookup_column_name(columns).alias("feature"),
        "non_fraud_mean",
        "fraud_mean",
        "absolute_difference",
        "gap_rank",
    )


def class_histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``histograms`` per column and class, with the column name in ``feature``."""
    histograms_df = histograms(
        unpivot_columns(df.filter(is_labelled()), columns, [LABEL_COLUMN]),
        ["column_no", LABEL_COLUMN],
    )
    return histograms_df.select(
        lookup_column_name(columns).alias("feature"),
        *histograms_df.drop("column_no").columns,
    )


def top_feature_histograms(
    df: DataFrame, columns: Sequence[str], top_n: int = 8
) -> DataFrame:
    """Compute ``class_histograms`` for the ``top_n`` columns whose class means differ most; only those are reread."""
    top_features = class_mean_differences(df, columns).orderBy("gap_rank").head(top_n)
    return class_histograms(df, [row.feature for row in top_features])


def skewness_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's bias-corrected skewness: null for fewer than three values, and 0 for a constant column."""
    count = F.count("value").cast("double")
    corrected = try_divide(F.skewness("value") * sqrt(count * (count - 1)), count - 2)
    skewness = when(
        count >= 3, when(F.min("value") == F.max("value"), 0.0).otherwise(corrected)
    )
    report_df = (
        unpivot_columns(df, columns)
        .groupBy("column_no")
        .agg(F.count("value").alias("value_count"), skewness.alias("skewness"))
    )
    return with_extreme_ranks(
        _ensure_row_per_column(report_df, columns), "skewness", "column_no"
    ).select(
        lookup_column_name(columns).alias("feature"),
        "value_count",
        "skewness",
        "high_rank",
        "low_rank",
    )


def label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Pearson correlation with the label over rows where both are present; null if undefined."""
    value, label = col("value"), col(LABEL_COLUMN)
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    pearson = try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))
    report_df = (
        unpivot_columns(df.filter(label.isNotNull()), columns, [LABEL_COLUMN])
        .filter(value.isNotNull())
        .groupBy("column_no")
        .agg(when(has_variance, pearson).alias("correlation"))
    )
    return with_extreme_ranks(
        _ensure_row_per_column(report_df, columns), "correlation", "column_no"
    ).select(
        lookup_column_name(columns).alias("feature"),
        "correlation",
        "high_rank",
        "low_rank",
    )
