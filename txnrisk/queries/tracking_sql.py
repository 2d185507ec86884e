"""DuckDB SQL for the run log queries."""

from txnrisk.queries.common_sql import parse_decimal_sql

_LATEST_METRICS_CTE = """
current_metrics AS (
    SELECT run_id, metric_name AS name, max(metric_value) FILTER (isfinite(metric_value)) AS value
    FROM (SELECT * FROM run_metrics QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, metric_name))
    GROUP BY run_id, metric_name
)"""

_PARAMS_SUBQUERY = "(SELECT run_id, map(list(param_name), list(param_value)) AS p FROM run_params GROUP BY run_id)"


def _build_metrics_sql(*metric_names: str) -> str:
    return ", ".join(f"m['{name}'] AS {name}" for name in metric_names)


TRIALS_CTE = f"""{_LATEST_METRICS_CTE},
trials AS (
    SELECT run_id, p['model_name'] AS model_name,
           CASE WHEN regexp_full_match(p['trial_number'], '[0-9]{{1,18}}')
                THEN try_cast(p['trial_number'] AS BIGINT) END AS trial_number,
           m['default_pr_auc'] AS objective_pr_auc,
           {_build_metrics_sql("default_precision", "default_recall", "default_f1_score", "default_roc_auc")},
           coalesce(m['best_f1_threshold'], {parse_decimal_sql("p['best_f1_threshold']")}) AS best_f1_threshold,
           {_build_metrics_sql("best_f1_precision", "best_f1_recall")}, m['best_f1_f1_score'] AS best_f1_score,
           coalesce(m['best_cost_threshold'], {parse_decimal_sql("p['best_cost_threshold']")}) AS best_cost_threshold,
           {_build_metrics_sql("minimum_business_cost", "best_cost_precision", "best_cost_recall", "best_cost_f1_score")},
           {_build_metrics_sql("best_cost_false_negatives", "best_cost_false_positives")},
           status, start_time, end_time, p['parent_run_id'] AS parent_run_id
    FROM tracked_runs JOIN {_PARAMS_SUBQUERY} USING (run_id)
    LEFT JOIN (SELECT run_id, map(list(name), list(value)) AS m FROM current_metrics GROUP BY run_id) USING (run_id)
    WHERE experiment = 'tuning' AND p['trial_number'] IS NOT NULL
),
eligible AS (
    SELECT *, row_number() OVER (ORDER BY objective_pr_auc DESC, trial_number NULLS LAST, run_id) AS standing,
           coalesce(best_cost_threshold, best_f1_threshold, 0.5) AS deployment_threshold,
           CASE WHEN best_cost_threshold IS NOT NULL THEN 'best_cost_threshold'
                WHEN best_f1_threshold IS NOT NULL THEN 'best_f1_threshold' ELSE 'default_0.5' END AS threshold_source
    FROM trials WHERE objective_pr_auc IS NOT NULL
)"""

EXPERIMENT_RUNS = f"""
WITH {_LATEST_METRICS_CTE}
SELECT run_id, run_name, status, start_time, end_time,
       coalesce((SELECT list({{name: param_name, value: param_value}} ORDER BY param_name)
                 FROM run_params WHERE run_id = run.run_id), []) AS params,
       coalesce((SELECT list({{name: name, value: value}} ORDER BY name)
                 FROM current_metrics WHERE run_id = run.run_id), []) AS metrics
FROM tracked_runs AS run WHERE experiment = 'benchmark_full'"""

RECOVER_TRIALS = f"WITH {TRIALS_CTE} SELECT * EXCLUDE (parent_run_id) FROM trials"

BEST_TRIAL_PER_MODEL = f"""
WITH {TRIALS_CTE}
SELECT model_name,
       row_number() OVER (ORDER BY objective_pr_auc DESC, best_f1_score DESC NULLS LAST,
                                   minimum_business_cost NULLS LAST, model_name)::INT AS place,
       run_id, trial_number, objective_pr_auc, best_f1_threshold, best_f1_score, best_cost_threshold,
       minimum_business_cost, best_cost_false_negatives, best_cost_false_positives
FROM (SELECT DISTINCT ON (model_name) * FROM eligible WHERE model_name IS NOT NULL ORDER BY model_name, standing)"""

STUDY_THRESHOLDS = f"""
WITH {TRIALS_CTE}
SELECT parent_run_id, count(*) OVER study AS trial_count, run_id, model_name, trial_number AS selected_trial_number,
       objective_pr_auc AS validation_pr_auc, deployment_threshold, threshold_source
FROM eligible WHERE parent_run_id IS NOT NULL
WINDOW study AS (PARTITION BY parent_run_id) QUALIFY standing = min(standing) OVER study"""

FAILURE_REPORT = f"""
SELECT run_id, experiment, p['model_name'] AS model_name, p['error'] AS error, start_time
FROM tracked_runs JOIN {_PARAMS_SUBQUERY} USING (run_id) WHERE p['status'] = 'failed'"""
