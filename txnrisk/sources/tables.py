"""The standard Parquet tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import RAW_COLUMNS
from txnrisk.sources import files

MODEL_TAGS = ("model_family", "imbalance_strategy", "model_type")

_RAW_FIELDS = ", ".join(f"{name} double" for name in RAW_COLUMNS)

SCHEMAS = {
    "card_transactions": f"txn_id bigint, batch_id bigint, {_RAW_FIELDS}, is_fraud int",
    "serving_features": "feature_name string, feature_pos bigint, center double, spread double",
    "serving_trees": (
        "tree_no bigint, node_no bigint, feature_pos bigint, cut double, left_no bigint, right_no bigint, "
        "leaf_value double, cover double"
    ),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, replica_name string, endpoint string, body string",
    "pasted_inputs": "paste_id bigint, input_mode string, pasted_text string",
    "model_scores": (
        "txn_id bigint, model_name string, holdout string, y_true int, "
        "probability double, margin double, normality double"
    ),
    "model_catalog": "model_name string, model_family string, imbalance_strategy string, model_type string",
    "tracked_runs": (
        "run_id string, experiment string, run_name string, status string, "
        "start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp_ntz",
}


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``base_dir``."""
    return files.join_path(base_dir, f"{table_name}.parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema of ``table_name``. Raise ``FileNotFoundError`` if the path does not exist."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        files.require_path(spark, path, f"{table_name} table")
    )


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``base_dir`` with its declared schema."""
    return read_with_schema(spark, table_path(base_dir, table_name), table_name)


def read_stream_with_schema(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` with the schema of ``table_name``."""
    # Spark skips files much older than the newest one. Raise maxFileAge so late-arriving files are not lost.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.require_path(spark, source_dir, f"{table_name} stream"))
