"""Build experiment tracking reports from the run log and stored scores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    lit,
    map_from_arrays,
    md5,
)

from txnrisk.functions.decisions import DEFAULT_THRESHOLD
from txnrisk.functions.features import is_labelled
from txnrisk.functions.metrics import METRICS
from txnrisk.operators.evaluation import (
    SCORECARD_TYPES,
    evaluate_at,
    rank_scorecards,
    build_scorecards,
)
from txnrisk.operators.scores import (
    labelled_probabilities,
    normalize_scores,
    filter_by_holdout,
)
from txnrisk.operators.tracking import (
    TUNING_EXPERIMENT,
    select_best_trials,
    get_latest_metrics,
    get_failed_runs,
    pivot_params,
    rank_tuned_models,
    build_trial_table,
)
from txnrisk.session import materialize
from txnrisk.sources import files
from txnrisk.sources.reports import write_csv, write_ranking
from txnrisk.sources.run_log import RunLog, utc_now
from txnrisk.sources.tables import MODEL_TAGS, read_with_schema

_BEST_TRIAL_COLUMNS = (
    "model_name",
    "place",
    "run_id",
    "trial_number",
    "objective_pr_auc",
    "best_f1_threshold",
    "best_f1_score",
    "best_cost_threshold",
    "minimum_business_cost",
    "best_cost_false_negatives",
    "best_cost_false_positives",
)


def write_best_trials(trials: DataFrame, output_path: str) -> DataFrame:
    """Write each model's best trial as CSV, ordered by rank, and return those rows."""
    ranked_trials = rank_tuned_models(select_best_trials(trials, "model_name")).select(
        *_BEST_TRIAL_COLUMNS
    )
    return write_ranking(ranked_trials, files.join_path(output_path, "best_trials"))


def recover_trials(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    experiment: str = TUNING_EXPERIMENT,
) -> DataFrame:
    """Rebuild a tuning experiment's trial table from the run log, and save it with the best trial per model."""
    trials = materialize(
        build_trial_table(RunLog(spark, log_path), experiment).drop("parent_run_id")
    )
    if trials.isEmpty():
        raise LookupError(f"Experiment {experiment!r} has no trials")
    sort_keys = (
        asc_nulls_last("model_name"),
        desc_nulls_last("objective_pr_auc"),
        "run_id",
    )
    write_csv(trials.orderBy(*sort_keys), files.join_path(output_path, "all_trials"))
    write_best_trials(trials, output_path)
    return trials


def report_failures(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Return the failed runs in the run log and, if there are any, write their model names and errors as CSV."""
    failed_runs = materialize(get_failed_runs(RunLog(spark, log_path)))
    if not failed_runs.isEmpty():
        write_csv(
            failed_runs.select("model_name", "error"),
            files.join_path(output_path, "failures"),
        )
    return failed_runs


def write_leaderboard(
    spark: SparkSession, scores_path: str, catalog_path: str, output_path: str
) -> DataFrame:
    """Rank models by validation scorecards built from their stored scores, and write the leaderboard as CSV."""
    scores = normalize_scores(
        filter_by_holdout(read_with_schema(spark, scores_path, "model_scores"), "valid")
    ).filter(is_labelled())
    tags = read_with_schema(spark, catalog_path, "model_catalog")
    leaderboard = rank_scorecards(
        build_scorecards(scores, ["model_name"]).join(tags, "model_name", "left")
    )
    columns = ("model_name", *MODEL_TAGS, "place", *SCORECARD_TYPES)
    return write_ranking(
        leaderboard.select(*columns), files.join_path(output_path, "leaderboard")
    )


def log_evaluations(
    spark: SparkSession, scores_path: str, log_path: str, experiment: str | None = None
) -> DataFrame:
    """Log one run per model with its validation metrics at the default threshold, under a new experiment.

    Returns the experiment as read back from the log, with one row per run and metric.
    """
    start_time = utc_now()
    run_log = RunLog(spark, log_path)
    if (
        experiment
        and not run_log.runs().filter(col("experiment") == experiment).isEmpty()
    ):
        raise ValueError(f"The run log already has an experiment {experiment!r}")
    experiment = experiment or f"evaluation_{uuid.uuid4().hex}"
    scores = labelled_probabilities(
        filter_by_holdout(read_with_schema(spark, scores_path, "model_scores"), "valid")
    )
    metrics_df = materialize(evaluate_at(scores, ["model_name"], DEFAULT_THRESHOLD))
    params = {
        "model_name": col("model_name"),
        "threshold": lit(DEFAULT_THRESHOLD),
        "valid_rows": col("row_count"),
        "valid_frauds": col("fraud_count"),
    }
    param_values = array(*(value.cast("string") for value in params.values()))
    run_log.append(
        metrics_df.select(
            md5(concat(lit(uuid.uuid4().hex), "model_name")).alias("run_id"),
            lit(experiment).alias("experiment"),
            col("model_name").alias("run_name"),
            lit("FINISHED").alias("status"),
            lit(start_time.isoformat()).cast("timestamp_ntz").alias("start_time"),
            lit(utc_now().isoformat()).cast("timestamp_ntz").alias("end_time"),
            map_from_arrays(lit(list(params)), param_values).alias("params"),
            map_from_arrays(lit(list(METRICS)), array(*METRICS)).alias("metrics"),
        )
    )
    return (
        run_log.runs()
        .filter(col("experiment") == experiment)
        .join(pivot_params(run_log, list(params)), "run_id")
        .join(get_latest_metrics(run_log.metrics()), "run_id")
        .selectExpr(
            "model_name",
            "metric_name",
            "metric_value",
            "bigint(valid_rows)",
            "bigint(valid_frauds)",
            "run_id",
        )
    )
