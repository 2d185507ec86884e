"""Experiment tracking queries over the run log tables in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.tracking import (
    select_best_trials,
    build_experiment_table,
    build_trial_table,
)
from txnrisk.plans import tracking
from txnrisk.session import new_scratch_path
from txnrisk.sources.run_log import RunLog


def experiment_runs(
    spark: SparkSession, data_dir: str, experiment: str = "benchmark_full"
) -> DataFrame:
    """Return an experiment's runs with their parameters and latest metrics."""
    return build_experiment_table(RunLog(spark, data_dir), experiment)


def recover_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tuning trials table from the run log."""
    return tracking.recover_trials(spark, data_dir, new_scratch_path(spark, "trials"))


def best_trial_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial for each tuned model and rank the models."""
    return tracking.write_best_trials(
        build_trial_table(RunLog(spark, data_dir)), new_scratch_path(spark, "trials")
    )


def study_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its deployment threshold for each tuning study."""
    return select_best_trials(
        build_trial_table(RunLog(spark, data_dir)), "parent_run_id"
    ).selectExpr(
        "parent_run_id",
        "trial_count",
        "run_id",
        "model_name",
        "trial_number AS selected_trial_number",
        "objective_pr_auc AS validation_pr_auc",
        "deployment_threshold",
        "threshold_source",
    )


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that failed to train, with their logged errors."""
    return tracking.report_failures(
        spark, data_dir, new_scratch_path(spark, "failures")
    )
