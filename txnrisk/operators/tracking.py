"""Query the run log for experiments, trials and failed runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    min_by,
    sort_array,
    struct,
)

from txnrisk.functions.decisions import select_deployment_threshold
from txnrisk.functions.numbers import finite_or_null
from txnrisk.functions.text import parse_decimal, parse_whole_number
from txnrisk.operators.relational import with_row_number
from txnrisk.sources.run_log import RunLog

TUNING_EXPERIMENT = "tuning"

# Metric columns of the trial table. Two of them are logged under a different name.
TRIAL_METRICS = (
    "objective_pr_auc",
    "default_precision",
    "default_recall",
    "default_f1_score",
    "default_roc_auc",
    "best_f1_threshold",
    "best_f1_precision",
    "best_f1_recall",
    "best_f1_score",
    "best_cost_threshold",
    "minimum_business_cost",
    "best_cost_precision",
    "best_cost_recall",
    "best_cost_f1_score",
    "best_cost_false_negatives",
    "best_cost_false_positives",
)
_METRIC_SOURCE_COLUMNS = {
    "objective_pr_auc": "default_pr_auc",
    "best_f1_score": "best_f1_f1_score",
}
_THRESHOLDS = ("best_f1_threshold", "best_cost_threshold")


def get_experiment_runs(run_log: RunLog, experiment: str) -> DataFrame:
    """Return the runs of an experiment. Raise ``LookupError`` if the experiment is unknown."""
    runs_df = run_log.runs().filter(col("experiment") == experiment)
    if runs_df.isEmpty():
        raise LookupError(
            f"The run log at {run_log.folder} has no experiment {experiment!r}"
        )
    return runs_df


def get_latest_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return the latest value per run and metric: the largest finite value at the last timestamp, or null if none."""
    latest = F.max(struct("logged_at", finite_or_null("metric_value").alias("value")))
    return metrics_df.groupBy("run_id", "metric_name").agg(
        latest["value"].alias("metric_value")
    )


def _pivot_by_run(df: DataFrame, prefix: str, names: Sequence[str]) -> DataFrame:
    name = col(f"{prefix}_name")
    value = col(f"{prefix}_value")
    return (
        df.filter(name.isin(*names))
        .groupBy("run_id")
        .pivot(f"{prefix}_name", list(names))
        .agg(F.max(value))
    )


def _filter_by_runs(df: DataFrame, runs_df: DataFrame | None) -> DataFrame:
    return (
        df
        if runs_df is None
        else df.join(runs_df.select("run_id"), "run_id", "left_semi")
    )


def pivot_params(
    run_log: RunLog, names: Sequence[str], runs_df: DataFrame | None = None
) -> DataFrame:
    """Pivot the named parameters into string columns for runs that have any, optionally limited to ``runs_df``."""
    return _pivot_by_run(_filter_by_runs(run_log.params(), runs_df), "param", names)


def pivot_metrics(
    run_log: RunLog, names: Sequence[str], runs_df: DataFrame | None = None
) -> DataFrame:
    """Pivot the named metrics' latest values into columns for runs that have any, optionally limited to ``runs_df``."""
    return _pivot_by_run(
        get_latest_metrics(_filter_by_runs(run_log.metrics(), runs_df)), "metric", names
    )


def build_experiment_table(run_log: RunLog, experiment: str) -> DataFrame:
    """Return one row per run of an experiment, with its ``params`` and latest ``metrics`` as arrays sorted by name."""
    runs_df = get_experiment_runs(run_log, experiment).drop("experiment")
    params_df, metrics_df = (
        _filter_by_runs(df, runs_df) for df in (run_log.params(), run_log.metrics())
    )
    for prefix, df in (
        ("param", params_df),
        ("metric", get_latest_metrics(metrics_df)),
    ):
        entry = struct(
            col(f"{prefix}_name").alias("name"), col(f"{prefix}_value").alias("value")
        )
        entries_df = df.groupBy("run_id").agg(
            sort_array(collect_set(entry)).alias(f"{prefix}s")
        )
        runs_df = runs_df.join(entries_df, "run_id", "left").withColumn(
            f"{prefix}s", coalesce(f"{prefix}s", array())
        )
    return runs_df


def build_trial_table(
    run_log: RunLog, experiment: str = TUNING_EXPERIMENT
) -> DataFrame:
    """Return one row per run that has a trial number, regardless of status.

    Some runs log their thresholds as metrics and others as parameters, so both are read.
    """
    runs_df = get_experiment_runs(run_log, experiment)
    params_df = pivot_params(
        run_log, ["model_name", "trial_number", "parent_run_id", *_THRESHOLDS], runs_df
    )
    params_df = params_df.withColumnsRenamed(
        {name: f"{name}_text" for name in _THRESHOLDS}
    )
    metrics_df = pivot_metrics(
        run_log,
        [_METRIC_SOURCE_COLUMNS.get(name, name) for name in TRIAL_METRICS],
        runs_df,
    )

    def resolve_metric(name: str) -> Column:
        if name in _THRESHOLDS:
            return coalesce(name, finite_or_null(parse_decimal(col(f"{name}_text"))))
        return col(_METRIC_SOURCE_COLUMNS.get(name, name))

    return (
        runs_df.join(params_df.filter(col("trial_number").isNotNull()), "run_id")
        .join(metrics_df, "run_id", "left")
        .select(
            "run_id",
            "model_name",
            parse_whole_number(col("trial_number")).alias("trial_number"),
            *(resolve_metric(name).alias(name) for name in TRIAL_METRICS),
            "status",
            "start_time",
            "end_time",
            "parent_run_id",
        )
    )


def select_best_trials(trials_df: DataFrame, group_col: str) -> DataFrame:
    """Return the trial with the highest objective per group, with ``trial_count`` and its deployment threshold.

    Ties are broken by lowest trial number, then lowest run id.
    """
    trial_number = col("trial_number")
    sort_key = struct(
        -col("objective_pr_auc"), trial_number.isNull(), trial_number, "run_id"
    )
    return (
        trials_df.filter(
            col(group_col).isNotNull() & col("objective_pr_auc").isNotNull()
        )
        .groupBy(col(group_col).alias("group"))
        .agg(
            min_by(struct(*trials_df.columns), sort_key).alias("best"),
            count("*").alias("trial_count"),
        )
        .select("best.*", "trial_count")
        .select("*", *select_deployment_threshold())
    )


def get_best_trial(
    run_log: RunLog, model_name: str, experiment: str = TUNING_EXPERIMENT
) -> Row:
    """Return a model's ``select_best_trials`` row. Raise ``LookupError`` if it has no trial with an objective."""
    trials_df = build_trial_table(run_log, experiment).filter(
        col("model_name") == model_name
    )
    best_trial = select_best_trials(trials_df, "model_name").first()
    if best_trial is None:
        raise LookupError(
            f"Experiment {experiment!r} has no eligible trial of {model_name}"
        )
    return best_trial


def rank_tuned_models(best_trials_df: DataFrame) -> DataFrame:
    """Rank the models' best trials as ``place``: by objective, then best F1, then lowest cost."""
    order_by = [
        desc("objective_pr_auc"),
        desc_nulls_last("best_f1_score"),
        asc_nulls_last("minimum_business_cost"),
    ]
    return with_row_number(best_trials_df, [*order_by, "model_name"])


def get_failed_runs(run_log: RunLog) -> DataFrame:
    """Return one row per run that logged a model failure, with its error."""
    failed_df = (
        pivot_params(run_log, ["status", "model_name", "error"])
        .filter(col("status") == "failed")
        .drop("status")
    )
    return (
        run_log.runs()
        .join(failed_df, "run_id")
        .select("run_id", "experiment", "model_name", "error", "start_time")
    )
