"""Train, finalise and register the champion model."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.columns import (
    INPUT_NAMES,
    KEY_COLUMN,
    LABEL_COLUMN,
    RAW_COLUMNS,
    SPLIT_COLUMN,
)
from txnrisk.functions.decisions import DEFAULT_THRESHOLD
from txnrisk.functions.features import is_complete
from txnrisk.functions.metrics import DEFAULT_COSTS, METRICS, Costs
from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.base import Learner
from txnrisk.models.catalog import CHAMPION, FULL_CATALOG
from txnrisk.models.store import load_model, save_model
from txnrisk.operators.evaluation import evaluate_at, per_class_report, build_scorecards
from txnrisk.operators.rows import filter_valid_transactions
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.scoring import with_decisions, with_fraud_score
from txnrisk.operators.tracking import get_best_trial
from txnrisk.plans.preprocessing import preprocess
from txnrisk.plans.training import train_model
from txnrisk.session import create_local_df, materialize, spread
from txnrisk.sources import files
from txnrisk.sources.raw_csv import read_transactions
from txnrisk.sources.registry import (
    RECORD_FILE,
    TEST_METRICS_FILE,
    ModelRegistry,
    load_champion_record,
    read_champion_record,
)
from txnrisk.sources.reports import log_report, write_csv, write_table
from txnrisk.sources.run_log import Run, RunLog, utc_now
from txnrisk.sources.splits import read_splits, splits_path

EXAMPLE_ROWS = 5

_MODEL_NAME_COLUMN = "champion_model_name"
_TEST_METRIC_COLUMNS = ("threshold", *METRICS, "business_cost")
_AGGREGATE_COLUMNS = ("_positives", "_negatives", "_cost")
_INFO_FIELDS = {
    "model_name": _MODEL_NAME_COLUMN,
    "selected_trial_number": "selected_trial_number",
    "validation_pr_auc": "validation_objective_pr_auc",
    "deployment_threshold": "deployment_threshold",
    "threshold_source": "threshold_source",
    "selection_reason": "selection_reason",
}

logger = logging.getLogger(__name__)


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return with_decisions(
        scores.withColumnRenamed("score", "fraud_probability"), threshold
    )


def _save_champion_results(
    record: dict[str, Any], test_scores: DataFrame, output_path: str, costs: Costs
) -> DataFrame:
    """Save the champion record and test results. Return the record and test metrics as a single row."""
    spark = test_scores.sparkSession
    threshold = record["deployment_threshold"]
    model_scores = test_scores.withColumn(
        _MODEL_NAME_COLUMN, lit(record[_MODEL_NAME_COLUMN])
    )
    metrics_df = materialize(
        evaluate_at(model_scores, [_MODEL_NAME_COLUMN], threshold, costs).select(
            _MODEL_NAME_COLUMN, *METRICS, "business_cost"
        )
    )
    if (metrics := metrics_df.drop(_MODEL_NAME_COLUMN).first()) is None:
        raise ValueError("There are no usable test rows")
    record = {
        **record,
        "false_negative_cost": costs.false_negative,
        "false_positive_cost": costs.false_positive,
    }
    files.write_json(spark, files.join_path(output_path, RECORD_FILE), record)
    files.write_json(
        spark,
        files.join_path(output_path, TEST_METRICS_FILE),
        {"threshold": threshold, **metrics.asDict()},
    )

    predictions = _to_predictions(test_scores, threshold).withColumnRenamed(
        LABEL_COLUMN, "y_true"
    )
    columns = (KEY_COLUMN, "y_true", "fraud_probability", "prediction")
    write_csv(
        predictions.select(*columns), files.join_path(output_path, "test_predictions")
    )
    write_csv(
        per_class_report(metrics_df, []), files.join_path(output_path, "class_report")
    )
    log_report("Test results by class", per_class_report(metrics_df, []))
    return read_champion_record(spark, files.join_path(output_path, RECORD_FILE)).join(
        metrics_df, _MODEL_NAME_COLUMN
    )


def get_trial_thresholds(trial: Row) -> dict[str, float]:
    """Return a trial's candidate thresholds, keyed by source in order of preference."""
    logged_thresholds = {
        name: trial[name]
        for name in ("best_cost_threshold", "best_f1_threshold")
        if trial[name] is not None
    }
    return logged_thresholds | {"default_0.5": DEFAULT_THRESHOLD}


def finalize_champion(
    spark: SparkSession,
    model_path: str,
    trials_path: str,
    test_path: str,
    output_path: str,
    log_path: str,
    model_name: str = CHAMPION,
    costs: Costs = DEFAULT_COSTS,
    threshold_source: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on held-out test data, using the threshold from its best logged trial.

    ``test_path`` contains raw transactions or stored splits, in which case the test split is used.
    ``threshold_source`` selects a key from ``get_trial_thresholds`` and defaults to the first.
    """
    start_time = utc_now()
    model = load_model(spark, model_path)
    trial = get_best_trial(RunLog(spark, trials_path), model_name)
    if files.exists(spark, splits_path(test_path)):
        test_df = read_splits(spark, test_path).part("test")
    else:
        test_df = Scaler.load(spark, model_path).transform(
            filter_valid_transactions(spread(read_transactions(spark, test_path)))
        )
    record = {
        _MODEL_NAME_COLUMN: model_name,
        "champion_model_path": str(model_path),
        "run_id": trial.run_id,
        "selected_trial_number": trial.trial_number,
        "validation_objective_pr_auc": trial.objective_pr_auc,
        "deployment_threshold": get_trial_thresholds(trial)[
            threshold_source or trial.threshold_source
        ],
        "threshold_source": threshold_source or trial.threshold_source,
        "selection_reason": f"Highest validation average precision of {trial.trial_count} {model_name} trials.",
    }
    scores = materialize(
        with_fraud_score(test_df, model).select(KEY_COLUMN, LABEL_COLUMN, "score")
    )
    result = _save_champion_results(record, scores, output_path, costs)
    metrics = files.read_json(spark, files.join_path(output_path, TEST_METRICS_FILE))
    RunLog(spark, log_path).record(
        [Run("champion", f"{model_name}_test", start_time, record, metrics)]
    )
    return result


def register_champion(
    spark: SparkSession,
    model_path: str,
    record_path: str,
    examples_path: str,
    registry_path: str,
    log_path: str,
    metrics_path: str | None = None,
) -> int:
    """Register a new model version with its scaler, champion record, input names, example rows and test metrics.

    ``metrics_path`` is the test metrics JSON file written by a champion job. If provided, it must exist.
    """
    start_time = utc_now()
    registry = ModelRegistry(spark, registry_path)
    model = load_model(spark, model_path)
    scaler = Scaler.load(spark, model_path)
    record = load_champion_record(spark, record_path)
    fields = {
        name: value for name, value in record.asDict().items() if value is not None
    }
    metrics = (
        files.read_json(spark, files.require_path(spark, metrics_path, "test metrics"))
        if metrics_path
        else {}
    )
    examples = (
        read_transactions(spark, examples_path)
        .filter(is_complete())
        .select(KEY_COLUMN, *RAW_COLUMNS)
    )

    draft_path = save_model(spark, model, registry.new_draft(), scaler)
    files.write_json(
        spark,
        files.join_path(draft_path, RECORD_FILE),
        {**fields, "input_names": INPUT_NAMES},
    )
    files.write_json(spark, files.join_path(draft_path, TEST_METRICS_FILE), metrics)
    write_table(
        examples.orderBy(KEY_COLUMN).limit(EXAMPLE_ROWS),
        files.join_path(draft_path, "input_example"),
    )
    version = registry.publish(draft_path)
    params = {**fields, "model_version": version, "registry": registry_path}
    run_metrics = {
        f"final_test_{name}": metrics.get(name) for name in _TEST_METRIC_COLUMNS
    }
    RunLog(spark, log_path).record(
        [Run("registration", f"version_{version}", start_time, params, run_metrics)]
    )
    return version


def model_info(
    spark: SparkSession, model_path: str, version: int | None = None
) -> DataFrame:
    """Return the champion's name, trial, threshold and selection reason as a single row, and log them as JSON.

    ``model_path`` is a champion record, a directory containing one, or a registry (latest version by default).
    """
    registry = ModelRegistry(spark, model_path)
    resolved_path = (
        registry.model_folder(version)
        if version is not None or registry.versions()
        else str(model_path)
    )
    record_path = (
        resolved_path
        if resolved_path.endswith(".json")
        else files.join_path(resolved_path, RECORD_FILE)
    )
    record = load_champion_record(spark, record_path)
    logger.info(
        json.dumps(
            {name: record[field] for name, field in _INFO_FIELDS.items()}, indent=2
        )
    )
    return (
        read_champion_record(spark, record_path)
        .select(*_INFO_FIELDS.values())
        .toDF(*_INFO_FIELDS)
    )


def list_versions(spark: SparkSession, registry_path: str) -> DataFrame:
    """List registered model versions with their test metrics. Missing metrics are null."""
    registry = ModelRegistry(
        spark, files.require_path(spark, registry_path, "registry")
    )
    rows = []
    for version in registry.versions():
        model_dir = registry.model_folder(version)
        record_path = files.join_path(model_dir, RECORD_FILE)
        metrics_path = files.join_path(model_dir, TEST_METRICS_FILE)
        metrics = (
            files.read_json(spark, metrics_path)
            if files.exists(spark, metrics_path)
            else {}
        )
        threshold_source = files.read_json(spark, record_path).get("threshold_source")
        rows.append(
            (version, threshold_source, *map(metrics.get, _TEST_METRIC_COLUMNS))
        )
    metric_fields = (
        f"final_test_{name} {'bigint' if name.endswith(_AGGREGATE_COLUMNS) else 'double'}"
        for name in _TEST_METRIC_COLUMNS
    )
    versions = create_local_df(
        spark,
        rows,
        ", ".join(["model_version int", "threshold_source string", *metric_fields]),
    )
    log_report("Registered versions", versions)
    return versions


def describe_version(
    spark: SparkSession, registry_path: str, version: int
) -> DataFrame:
    """Load a registered version and score its example rows, adding champion metadata and model size columns."""
    model_dir = ModelRegistry(spark, registry_path).model_folder(version)
    model = load_model(spark, model_dir)
    scaler = Scaler.load(spark, model_dir)
    record = load_champion_record(spark, files.join_path(model_dir, RECORD_FILE))
    trees = getattr(model, "trees", ())
    size_stats = {
        "feature_count": len(scaler.centers),
        "tree_count": len(trees),
        "node_count": sum(len(tree.feature) for tree in trees),
    }
    examples = scaler.transform(
        spark.read.parquet(files.join_path(model_dir, "input_example"))
    )
    return with_fraud_score(examples, model).select(
        lit(version).alias("model_version"),
        KEY_COLUMN,
        *(
            lit(record[name]).alias(name)
            for name in (_MODEL_NAME_COLUMN, "deployment_threshold", "threshold_source")
        ),
        *(lit(size).cast("bigint").alias(name) for name, size in size_stats.items()),
        col("score").alias("fraud_probability"),
    )


def _run_stage(
    spark: SparkSession,
    output_path: str,
    name: str,
    inputs: str,
    action: Callable[[], object],
) -> None:
    """Run ``action`` unless this stage has already completed with the same ``inputs``."""
    marker_path = files.join_path(output_path, "stages", f"{name}.json")
    if files.exists(spark, marker_path) and files.read_json(spark, marker_path) == {
        "finished_with": inputs
    }:
        logger.info("Stage %s is already done", name)
        return
    files.write_json(spark, marker_path, {"finished_with": None})
    action()
    files.write_json(spark, marker_path, {"finished_with": inputs})


def raw_to_champion(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    model_name: str = CHAMPION,
    costs: Costs = DEFAULT_COSTS,
    learner: Learner | None = None,
) -> DataFrame:
    """Preprocess raw data, train a model, and evaluate it on the test split at the minimum-cost validation threshold.

    ``learner`` overrides the catalog settings for ``model_name``. Reruns resume after the last completed
    stage. Returns predictions for the rows of all splits.
    """
    learner = learner or FULL_CATALOG[model_name].learner
    data_dir = files.join_path(output_path, "data")
    model_dir = files.join_path(output_path, "model")
    input_fingerprint = f"{files.fingerprint(spark, files.require_path(spark, input_path, 'transactions'))}, seed {seed}"
    _run_stage(
        spark,
        output_path,
        "prepare",
        input_fingerprint,
        partial(preprocess, spark, input_path, data_dir, seed),
    )
    fit = partial(train_model, spark, data_dir, model_dir, costs=costs, learner=learner)
    _run_stage(spark, output_path, "fit", f"{input_fingerprint}, {learner}", fit)

    scores = with_fraud_score(
        read_splits(spark, data_dir).rows, load_model(spark, model_dir)
    )
    scores = materialize(scores.select(KEY_COLUMN, SPLIT_COLUMN, LABEL_COLUMN, "score"))
    if (
        scorecard := build_scorecards(
            scores.filter(col(SPLIT_COLUMN) == "valid"), [SPLIT_COLUMN], costs
        ).first()
    ) is None:
        raise ValueError("There are no validation rows to choose a threshold on")
    record = {
        _MODEL_NAME_COLUMN: model_name,
        "champion_model_path": model_dir,
        "validation_objective_pr_auc": scorecard.default_pr_auc,
        "deployment_threshold": scorecard.best_cost_threshold,
        "threshold_source": "best_cost_threshold",
        "selection_reason": f"The threshold has the lowest validation cost, {scorecard.minimum_business_cost}.",
    }
    _save_champion_results(
        record, scores.filter(col(SPLIT_COLUMN) == "test"), output_path, costs
    )
    return _to_predictions(scores, scorecard.best_cost_threshold)
