"""The run log: three append-only Parquet tables of runs, their parameters and their metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from txnrisk.session import create_local_df
from txnrisk.sources import files
from txnrisk.sources.tables import SCHEMAS, read_table, table_path

ENTRY_SCHEMA = f"{SCHEMAS['tracked_runs']}, params map<string, string>, metrics map<string, double>"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log's timestamp columns."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """An experiment run to log. Parameters are stored as strings; metrics set to None are omitted."""

    experiment: str
    run_name: str
    start_time: datetime
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    status: str = "FINISHED"
    end_time: datetime = field(default_factory=utc_now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def as_entry(self) -> tuple:
        """Convert the run to a row matching ``ENTRY_SCHEMA``."""
        params = [(name, str(value)) for name, value in self.params.items()]
        metrics = [
            (name, float(value))
            for name, value in self.metrics.items()
            if value is not None
        ]
        return (
            self.run_id,
            self.experiment,
            self.run_name,
            self.status,
            self.start_time,
            self.end_time,
            params,
            metrics,
        )


@dataclass(frozen=True)
class RunLog:
    """Run log stored in ``folder``. Assumes a single writer; tables read as empty until the first write."""

    spark: SparkSession
    folder: str

    def _table(self, table_name: str) -> DataFrame:
        if files.exists(self.spark, table_path(self.folder, table_name)):
            return read_table(self.spark, self.folder, table_name)
        return create_local_df(self.spark, [], SCHEMAS[table_name])

    def runs(self) -> DataFrame:
        """Return one row per run."""
        return self._table("tracked_runs")

    def params(self) -> DataFrame:
        """Return one row per run and parameter."""
        return self._table("run_params")

    def metrics(self) -> DataFrame:
        """Return one row per logged value; a metric may have been logged several times."""
        return self._table("run_metrics")

    def append(self, entries: DataFrame) -> None:
        """Append rows matching ``ENTRY_SCHEMA``. ``entries`` is evaluated three times and must be deterministic.

        The runs table is written last. Readers ignore orphaned parameters and metrics, so each run becomes
        visible atomically, even if the job is interrupted.
        """
        params = entries.select(
            "run_id", explode("params").alias("param_name", "param_value")
        )
        metrics = entries.select(
            "run_id",
            explode("metrics").alias("metric_name", "metric_value"),
            col("end_time").alias("logged_at"),
        )
        for table_name, df in (
            ("run_params", params.filter(col("param_value").isNotNull())),
            ("run_metrics", metrics.filter(col("metric_value").isNotNull())),
            ("tracked_runs", entries.drop("params", "metrics")),
        ):
            df.write.mode("append").parquet(table_path(self.folder, table_name))

    def record(self, runs: Iterable[Run]) -> None:
        """Append a small batch of runs to the log."""
        if entries := [run.as_entry() for run in runs]:
            self.append(create_local_df(self.spark, entries, ENTRY_SCHEMA).coalesce(1))
