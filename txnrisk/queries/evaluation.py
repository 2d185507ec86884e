"""Model evaluation queries over stored holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN, V_COLUMNS
from txnrisk.functions.decisions import DEPLOYMENT_THRESHOLD
from txnrisk.functions.metrics import (
    CONFUSION_COUNTS,
    DEFAULT_COSTS,
    RATIO_METRICS,
    Costs,
)
from txnrisk.operators import evaluation, scores
from txnrisk.operators.monitoring import histogram_rows, aggregate_serving_metrics
from txnrisk.operators.scores import MODEL_HOLDOUT, filter_by_holdout
from txnrisk.plans import serving
from txnrisk.plans.tracking import write_leaderboard
from txnrisk.session import new_scratch_path
from txnrisk.sources.tables import read_table, table_path

_MODEL_KEYS = ("model_name",)


def _read_labelled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.labelled_probabilities(read_table(spark, data_dir, "model_scores"))


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each model's raw output to a single fraud score."""
    return scores.normalize_scores(read_table(spark, data_dir, "model_scores")).drop(
        LABEL_COLUMN
    )


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per model and holdout."""
    return evaluation.ranking_areas(
        _read_labelled_probabilities(spark, data_dir), MODEL_HOLDOUT
    )


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision with bounded error, without sorting the scores."""
    return evaluation.approximate_ranking_areas(
        _read_labelled_probabilities(spark, data_dir), MODEL_HOLDOUT
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute the confusion matrix, classification metrics and business cost at 99 thresholds."""
    return evaluation.threshold_sweep(
        _read_labelled_probabilities(spark, data_dir), MODEL_HOLDOUT, costs
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest validation F1 for each model."""
    sweep = filter_by_holdout(threshold_sweep(spark, data_dir), "valid")
    return evaluation.best_f1_thresholds(sweep, _MODEL_KEYS).select(
        *_MODEL_KEYS, "threshold", *CONFUSION_COUNTS, *RATIO_METRICS
    )


def best_cost_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return the threshold with the lowest validation misclassification cost for each model."""
    sweep = filter_by_holdout(threshold_sweep(spark, data_dir, costs), "valid")
    return evaluation.min_cost_thresholds(sweep, _MODEL_KEYS).withColumnRenamed(
        "business_cost", "minimum_business_cost"
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's test metrics and business cost at its minimum-cost validation threshold."""
    labelled_df = _read_labelled_probabilities(spark, data_dir)
    return evaluation.evaluate_holdout(
        filter_by_holdout(labelled_df, "valid"),
        filter_by_holdout(labelled_df, "test"),
        _MODEL_KEYS,
        costs,
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support at the deployment threshold, plus their averages."""
    counts = evaluation.metrics_at(
        _read_labelled_probabilities(spark, data_dir),
        MODEL_HOLDOUT,
        DEPLOYMENT_THRESHOLD,
    )
    return evaluation.per_class_report(counts, MODEL_HOLDOUT)


def model_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard with each model's tags, rank and validation metrics at three thresholds."""
    paths = table_path(data_dir, "model_scores"), table_path(data_dir, "model_catalog")
    return write_leaderboard(spark, *paths, new_scratch_path(spark, "leaderboard"))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring counters and a cumulative probability histogram for each model."""
    predictions = scores.probabilities(read_table(spark, data_dir, "model_scores"))
    return histogram_rows(
        aggregate_serving_metrics(
            predictions.withColumnRenamed("score", "fraud_probability"), _MODEL_KEYS
        ),
        _MODEL_KEYS,
    )


def export_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's test predictions joined with the transaction features and labels."""
    paths = table_path(data_dir, "model_scores"), table_path(
        data_dir, "card_transactions"
    )
    return serving.export_test_predictions(
        spark, *paths, new_scratch_path(spark, "export")
    ).select(
        "model_name",
        KEY_COLUMN,
        "time_s",
        array(*V_COLUMNS).alias("v_values"),
        "amount",
        "fraud_probability",
        "prediction",
        "actual_class",
    )
