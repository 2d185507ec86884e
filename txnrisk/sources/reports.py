"""Writers for job output. Reruns overwrite only paths owned by this library."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnrisk.session import materialize
from txnrisk.sources import files

MAX_LOGGED_ROWS = 50

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

logger = logging.getLogger(__name__)


def log_report(title: str, report: DataFrame) -> None:
    """Log the first ``MAX_LOGGED_ROWS`` rows of a report if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s\n%s",
            title,
            report.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with a header. For a sorted DataFrame, file name order matches the sort order."""
    path = files.claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(
        path
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    path = files.claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Materialize a report, write it as CSV, log it, and return it."""
    report = materialize(report)
    write_csv(report, path)
    log_report(path, report)
    return report


def write_ranking(leaderboard: DataFrame, path: str) -> DataFrame:
    """Sort a leaderboard by ``place`` and write it with ``write_report``."""
    return write_report(leaderboard.orderBy("place"), path)
