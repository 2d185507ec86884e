"""Generate fraud alerts with SHAP explanations from a Parquet stream of raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import KEY_COLUMN
from txnrisk.models.deployment import Deployment
from txnrisk.models.shapley import Explainer
from txnrisk.operators.relational import with_columns_computed_once
from txnrisk.operators.scoring import (
    predict_transactions,
    top_reasons,
    with_contributions,
)
from txnrisk.sources.tables import read_stream_with_schema
from txnrisk.streaming.runner import start_stream, write_micro_batch


def _to_alerts(explained_df: DataFrame) -> DataFrame:
    return with_columns_computed_once(explained_df, reasons=top_reasons()).select(
        KEY_COLUMN,
        "batch_id",
        "fraud_probability",
        "risk_level",
        col("reasons.feature_name").alias("reason_features"),
        col("reasons.shap_value").alias("reason_contributions"),
    )


def alert_stream(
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
    """Write alerts with explanations to the ``alerts`` table and quarantine unscorable transactions in ``set_aside``."""
    deployment = Deployment.load(spark, model_path, version, threshold)
    source_df = read_stream_with_schema(
        spark, source_path, "card_transactions", files_per_batch
    )
    scored_df = predict_transactions(
        source_df, deployment.model, deployment.scaler(), deployment.threshold
    )
    # Computing SHAP values is the most expensive step, so filter out non-fraud predictions first.
    explained_df = with_contributions(
        scored_df.filter(~col("prediction").eqNullSafe(0)), Explainer(deployment.model)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_scored = col("status") == "ok"
        write_micro_batch(
            _to_alerts(batch_df.filter(is_scored)), output_path, "alerts", batch_id
        )
        write_micro_batch(
            batch_df.filter(~is_scored).select(*source_df.columns),
            output_path,
            "set_aside",
            batch_id,
        )

    return start_stream(explained_df, write_batch, progress_path, follow)
