"""Scoring and explanation queries using the model tables stored in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN, LABEL_COLUMN, PROCESSED_COLUMNS
from txnrisk.functions.features import is_complete, vector_to_columns
from txnrisk.functions.payloads import encode_item
from txnrisk.models.shapley import Explainer
from txnrisk.models.store import load_model
from txnrisk.operators import requests, uploads
from txnrisk.operators.monitoring import prediction_summary
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.scoring import (
    PREDICTION_COLUMNS,
    predict,
    predict_transactions,
    with_contributions,
)
from txnrisk.plans import serving
from txnrisk.session import materialize, new_scratch_path, spread
from txnrisk.sources.tables import read_table, table_path


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = spread(read_table(spark, data_dir, "card_transactions"))
    return Scaler.load(spark, data_dir).transform(transactions.filter(is_complete()))


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(
        requests.deduplicate_requests(read_table(spark, data_dir, "api_requests"))
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud probability, prediction and risk level for each transaction."""
    input_path = table_path(data_dir, "card_transactions")
    scored = serving.score_transactions(
        spark, input_path, data_dir, new_scratch_path(spark, "scores")
    )
    return scored.select(KEY_COLUMN, "batch_id", "status", *PREDICTION_COLUMNS)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored and flagged row counts, flag rate and accuracy for each batch."""
    transactions = spread(read_table(spark, data_dir, "card_transactions"))
    scored = predict_transactions(
        transactions, load_model(spark, data_dir), Scaler.load(spark, data_dir)
    )
    return prediction_summary(scored, ["batch_id"], LABEL_COLUMN)


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each complete transaction's log-odds into exact feature contributions (Shapley values)."""
    explained = with_contributions(
        _load_model_inputs(spark, data_dir), Explainer(load_model(spark, data_dir))
    )
    return explained.select(KEY_COLUMN, "base_value", "log_odds", "contributions")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's detected format or the reason it was rejected."""
    return uploads.build_validation_results(
        uploads.parse_lines(spread(read_table(spark, data_dir, "upload_lines")))
    )


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, prediction and label for each row of the accepted uploads."""
    uploads_path = table_path(data_dir, "upload_lines")
    return serving.score_uploads(
        spark, uploads_path, data_dir, new_scratch_path(spark, "uploads")
    ).predictions


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored and flagged row counts, flag rate and accuracy for each accepted upload."""
    parsed = materialize(
        uploads.parse_lines(spread(read_table(spark, data_dir, "upload_lines")))
    )
    scored = predict(
        uploads.extract_accepted_rows(parsed, Scaler.load(spark, data_dir)),
        load_model(spark, data_dir),
    )
    return prediction_summary(scored, ["upload_id"], "actual_class").drop("total_rows")


def score_pasted_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and prediction for each pasted list of feature values."""
    return serving.score_pasted(
        spark,
        table_path(data_dir, "pasted_inputs"),
        data_dir,
        new_scratch_path(spark, "pasted"),
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector and JSON scoring request for each complete transaction."""
    return _load_model_inputs(spark, data_dir).select(
        KEY_COLUMN, FEATURES_COLUMN, encode_item(col(FEATURES_COLUMN)).alias("body")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payload structure and feature count of each scoring request."""
    columns = ("request_id", "endpoint", "status", "item_count", "error_message")
    return _load_validated_requests(spark, data_dir).select(*columns)


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into one row per item, with one named column per feature."""
    items = requests.accepted_items(_load_validated_requests(spark, data_dir))
    return items.select(
        "request_id",
        "item_no",
        "endpoint",
        "received_at",
        *vector_to_columns(FEATURES_COLUMN, PROCESSED_COLUMNS),
    )


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each single-transaction request."""
    requests_path = table_path(data_dir, "api_requests")
    return serving.answer_single_requests(
        spark, requests_path, data_dir, new_scratch_path(spark, "answers")
    )


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each item in the valid batch requests."""
    requests_path = table_path(data_dir, "api_requests")
    return serving.answer_batch_requests(
        spark, requests_path, data_dir, new_scratch_path(spark, "answers")
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and top eight feature contributions for each valid explanation request."""
    requests_path = table_path(data_dir, "api_requests")
    return serving.answer_explain_requests(
        spark, requests_path, data_dir, new_scratch_path(spark, "explanations")
    )
