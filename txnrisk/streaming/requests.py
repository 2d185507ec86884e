"""Score and monitor prediction requests from a Parquet stream.

The watermark is omitted deliberately: late requests are never dropped, and duplicates are removed
no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import FEATURES_COLUMN
from txnrisk.models.deployment import Deployment
from txnrisk.operators import requests
from txnrisk.operators.monitoring import histogram_rows, aggregate_serving_metrics
from txnrisk.operators.scoring import PREDICTION_COLUMNS, predict
from txnrisk.sources import files
from txnrisk.sources.reports import write_table
from txnrisk.sources.tables import read_stream_with_schema
from txnrisk.streaming.runner import start_stream, write_micro_batch

SNAPSHOT_SLOTS = 4

_SNAPSHOT_MARKER = "_portion.json"


def _read_validated_stream(
    spark: SparkSession, source_path: str, files_per_batch: int | None
) -> DataFrame:
    source_df = read_stream_with_schema(
        spark, source_path, "api_requests", files_per_batch
    )
    return requests.validate(
        requests.deduplicate_requests(
            source_df, [requests.PREDICT, requests.PREDICT_BATCH]
        )
    )


def score_request_stream(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    progress_path: str,
    threshold: float | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    version: int | None = None,
) -> StreamingQuery:
    """Write predictions for valid requests to the ``predictions`` table and invalid requests to ``rejected``."""
    deployment = Deployment.load(spark, model_path, version, threshold)
    items = requests.explode_items(
        _read_validated_stream(spark, source_path, files_per_batch)
    )
    scored_df = predict(items, deployment.model, deployment.threshold).drop(
        FEATURES_COLUMN
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = batch_df.select(
            "request_id", "item_no", "received_at", *PREDICTION_COLUMNS
        )
        write_micro_batch(
            predictions.filter(col("item_no").isNotNull()),
            output_path,
            "predictions",
            batch_id,
        )
        write_micro_batch(
            requests.rejected_requests(batch_df), output_path, "rejected", batch_id
        )

    return start_stream(scored_df, write_batch, progress_path, follow)


def _snapshot_path(output_path: str, batch_id: int) -> str:
    return files.join_path(output_path, "totals", f"slot_{batch_id % SNAPSHOT_SLOTS}")


def monitor_request_stream(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    progress_path: str,
    threshold: float | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    version: int | None = None,
) -> StreamingQuery:
    """Maintain running counters and a probability histogram per replica. Read them with ``read_latest_totals``."""
    deployment = Deployment.load(spark, model_path, version, threshold)
    items = requests.accepted_items(
        _read_validated_stream(spark, source_path, files_per_batch)
    )
    totals = aggregate_serving_metrics(
        predict(items, deployment.model, deployment.threshold),
        ["replica_name"],
        deployment.threshold,
    )

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        # Write snapshots to slots round-robin, so readers always have a complete one available.
        write_table(
            histogram_rows(snapshot, ["replica_name"]),
            _snapshot_path(output_path, batch_id),
        )
        files.write_json(
            spark,
            files.join_path(_snapshot_path(output_path, batch_id), _SNAPSHOT_MARKER),
            {"portion": batch_id},
        )

    return start_stream(totals, write_snapshot, progress_path, follow, "complete")


def read_latest_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest complete snapshot written by ``monitor_request_stream``."""
    marker_paths = (
        files.join_path(_snapshot_path(output_path, slot), _SNAPSHOT_MARKER)
        for slot in range(SNAPSHOT_SLOTS)
    )
    batch_ids = [
        files.read_json(spark, path)["portion"]
        for path in marker_paths
        if files.exists(spark, path)
    ]
    if not batch_ids:
        raise FileNotFoundError(f"No serving totals at {output_path}")
    return spark.read.parquet(_snapshot_path(output_path, max(batch_ids)))
