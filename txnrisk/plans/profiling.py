"""Load raw transactions and write data profiling reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN, RAW_COLUMNS, RAW_NAMES
from txnrisk.operators import profile
from txnrisk.operators.rows import DERIVED_COLUMNS, join_labels, with_derived_features
from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources.raw_csv import (
    read_by_position,
    read_labels,
    read_raw_csv,
    read_transactions,
)
from txnrisk.sources.reports import log_report, write_report, write_table

DATA_COLUMNS = (*RAW_COLUMNS, LABEL_COLUMN)
CORRELATED_COLUMNS = (*DATA_COLUMNS, *DERIVED_COLUMNS)

logger = logging.getLogger(__name__)


def load_raw_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Load transactions from raw CSV files and log their row count, columns and class distribution."""
    transactions = read_raw_csv(spark, input_path)
    logger.info(
        "Loaded %d rows with the columns %s",
        transactions.count(),
        ", ".join(transactions.columns),
    )
    log_report(
        "Class mix", profile.class_distribution(transactions).orderBy(LABEL_COLUMN)
    )
    return transactions


def load_keyless_csv(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    labels_path: str | None = None,
) -> DataFrame:
    """Load keyless CSV files into a table, using the zero-based row position ``row_pos`` as a surrogate key.

    ``actual_class`` is joined by position from ``labels_path`` if provided. Otherwise it comes from the input's
    ``Class`` column, or is null if that is absent. Rows beyond the last label stay unlabelled; extra labels are ignored.
    """
    transactions = read_by_position(spark, features_path, RAW_NAMES, RAW_COLUMNS)
    if labels_path:
        transactions = join_labels(
            transactions.drop(LABEL_COLUMN), read_labels(spark, labels_path)
        )
    return write_table(
        transactions.withColumnsRenamed(
            {KEY_COLUMN: "row_pos", LABEL_COLUMN: "actual_class"}
        ),
        output_path,
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report to one row per item and statistic, using its first column as the item identifier."""
    id_column, *stat_columns = report.columns
    typed_df = report.select(
        col(id_column).cast("string").alias("item"),
        *(col(c).cast("double") for c in stat_columns),
    )
    return typed_df.unpivot("item", stat_columns, "statistic", "value").select(
        lit(name).alias("report"), "*"
    )


def _build_class_report(transactions: DataFrame) -> DataFrame:
    class_counts = profile.class_distribution(transactions)
    return class_counts.select(
        LABEL_COLUMN, col("row_count").alias("count"), "percentage"
    ).orderBy(desc("count"), LABEL_COLUMN)


def _build_amount_report(transactions: DataFrame) -> DataFrame:
    column_mapping = {"value_count": "count", "min_value": "min", "max_value": "max"}
    return (
        profile.describe_by_class(transactions, "amount")
        .withColumnsRenamed(column_mapping)
        .orderBy(LABEL_COLUMN)
    )


def _build_correlation_report(transactions: DataFrame) -> DataFrame:
    correlations = profile.label_correlations(
        with_derived_features(transactions), CORRELATED_COLUMNS
    )
    return correlations.orderBy(asc_nulls_last("high_rank")).selectExpr(
        "feature", "correlation AS pearson"
    )


_REPORT_BUILDERS = {
    "class_distribution": _build_class_report,
    "amount_by_class": _build_amount_report,
    "label_correlation": _build_correlation_report,
    "column_overview": lambda transactions: profile.column_overview(
        transactions
    ).orderBy("column_no"),
    "duplicates": lambda transactions: profile.duplicate_count(
        transactions, DATA_COLUMNS
    ),
}


def profile_transactions(
    spark: SparkSession, input_path: str, report_path: str
) -> DataFrame:
    """Write the class, amount, correlation, missing-value and duplicate reports as CSV.

    Returns the first three in long format, with columns ``report``, ``item``, ``statistic`` and ``value``.
    """
    transactions = read_transactions(spark, input_path)

    def save_report(name: str) -> DataFrame:
        return write_report(
            _REPORT_BUILDERS[name](transactions), files.join_path(report_path, name)
        )

    reports = run_concurrently(spark, save_report, list(_REPORT_BUILDERS))
    class_stats, amount_stats, correlations = map(
        _unpivot_report, _REPORT_BUILDERS, reports[:3]
    )
    return class_stats.union(amount_stats).union(correlations)
