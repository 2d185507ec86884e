"""DuckDB SQL reference implementations of the evaluation queries."""

from txnrisk.columns import V_COLUMNS
from txnrisk.functions.metrics import AUC_METRICS, METRICS
from txnrisk.queries.common_sql import (
    COUNT_COLUMNS_SQL,
    RATIO_COLUMNS_SQL,
    build_auc_cte,
    build_confusion_sql,
    build_histogram_sql,
)

_PROBABILITIES_SUBQUERY = "(SELECT DISTINCT *, probability AS fraud_probability FROM model_scores WHERE isfinite(probability))"

_SCORES_CTE = f"""
scores AS (
    SELECT model_name, holdout, y_true AS label, probability AS score FROM {_PROBABILITIES_SUBQUERY} WHERE y_true IN (0, 1)
)"""

_SWEEP_CTE = f"""
sweep AS (
    SELECT model_name, holdout, step_no::INT AS step_no, threshold, {build_confusion_sql("threshold")}
    FROM (SELECT *, (step_no - 1) * 0.01::DOUBLE + 0.01::DOUBLE AS threshold
          FROM (SELECT *, unnest(range(1, 100)) AS step_no FROM scores))
    GROUP BY model_name, holdout, step_no, threshold
),
best_f1 AS (
    SELECT DISTINCT ON (model_name) * FROM sweep WHERE holdout = 'valid' ORDER BY model_name, f1_score DESC, step_no
),
best_cost AS (
    SELECT DISTINCT ON (model_name) * FROM sweep WHERE holdout = 'valid' ORDER BY model_name, business_cost, step_no
)"""

NORMALIZE_SCORES = """
WITH sourced AS (
    SELECT *, CASE WHEN bool_or(isfinite(probability)) OVER same THEN 'probability'
                   WHEN bool_or(isfinite(margin)) OVER same THEN 'margin' ELSE 'normality' END AS score_source,
           CASE score_source WHEN 'probability' THEN probability WHEN 'margin' THEN margin ELSE -normality END AS x
    FROM (SELECT DISTINCT * FROM model_scores) WINDOW same AS (PARTITION BY model_name, holdout)
)
SELECT model_name, txn_id, holdout, score_source,
       if(score_source = 'probability', x,
          coalesce((x - min(x) OVER same) / nullif(max(x) OVER same - min(x) OVER same, 0), 0)) AS score
FROM sourced WHERE isfinite(x) WINDOW same AS (PARTITION BY model_name, holdout)"""

RANKING_AREAS = (
    f"WITH {_SCORES_CTE}, {build_auc_cte('model_name, holdout')} SELECT * FROM areas"
)

THRESHOLD_SWEEP = f"WITH {_SCORES_CTE}, {_SWEEP_CTE} SELECT * FROM sweep"

BEST_F1_THRESHOLD = f"WITH {_SCORES_CTE}, {_SWEEP_CTE} SELECT model_name, threshold, {COUNT_COLUMNS_SQL}, {RATIO_COLUMNS_SQL} FROM best_f1"

BEST_COST_THRESHOLD = f"""
WITH {_SCORES_CTE}, {_SWEEP_CTE}
SELECT model_name, threshold, business_cost AS minimum_business_cost, {COUNT_COLUMNS_SQL}, {RATIO_COLUMNS_SQL} FROM best_cost"""

HOLDOUT_EVALUATION = f"""
WITH {_SCORES_CTE}, {_SWEEP_CTE}, {build_auc_cte("model_name, holdout")}
SELECT model_name, threshold, validation_cost, {COUNT_COLUMNS_SQL}, {RATIO_COLUMNS_SQL}, roc_auc, pr_auc, business_cost
FROM (SELECT model_name, step_no, business_cost AS validation_cost FROM best_cost)
JOIN sweep USING (model_name, step_no) JOIN areas USING (model_name, holdout)
WHERE holdout = 'test'"""

PER_CLASS_REPORT = f"""
WITH {_SCORES_CTE},
lines AS (
    SELECT model_name, holdout, class::VARCHAR AS line_name,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
           count(*) FILTER (label = class) AS support, avg((label = predicted)::INT) AS accuracy
    FROM (SELECT *, (score >= 0.12)::INT AS predicted, unnest([0, 1]) AS class FROM scores)
    GROUP BY model_name, holdout, class
)
SELECT * FROM lines
UNION ALL
SELECT model_name, holdout, 'macro avg', avg("precision"), avg(recall), avg(f1_score),
       sum(support)::BIGINT, max(accuracy)
FROM lines GROUP BY model_name, holdout
UNION ALL
SELECT model_name, holdout, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM lines GROUP BY model_name, holdout"""

_OPERATING_POINT_EXPRS = ", ".join(
    f'"{"areas" if metric in AUC_METRICS else operating_point}"."{metric}" AS {operating_point}_{metric}'
    for operating_point in ("default", "best_f1", "best_cost")
    for metric in METRICS
)

MODEL_SCORECARDS = f"""
WITH scores AS (
    SELECT model_name, holdout, y_true AS label, score
    FROM ({NORMALIZE_SCORES})
    JOIN (SELECT DISTINCT model_name, txn_id, y_true FROM model_scores) USING (model_name, txn_id)
    WHERE holdout = 'valid' AND y_true IN (0, 1)
), {_SWEEP_CTE}, {build_auc_cte("model_name")},
cards AS (
    SELECT model_name, "default".threshold AS default_threshold, best_f1.threshold AS best_f1_threshold,
           best_cost.threshold AS best_cost_threshold, best_cost.business_cost AS minimum_business_cost,
           {_OPERATING_POINT_EXPRS}
    FROM (SELECT * FROM sweep WHERE threshold = 0.5) AS "default"
    JOIN best_f1 USING (model_name) JOIN best_cost USING (model_name) JOIN areas USING (model_name)
)
SELECT model_name, model_family, imbalance_strategy, model_type,
       row_number() OVER (ORDER BY round(default_pr_auc, 9) DESC NULLS LAST, best_f1_f1_score DESC,
                                   best_cost_recall DESC, model_name)::INT AS place,
       cards.* EXCLUDE (model_name)
FROM cards LEFT JOIN model_catalog USING (model_name)"""

PROBABILITY_HISTOGRAM = build_histogram_sql(_PROBABILITIES_SUBQUERY, "model_name")

EXPORT_TEST_PREDICTIONS = f"""
SELECT model_name, txn_id, time_s, [{", ".join(V_COLUMNS)}] AS v_values, amount, fraud_probability,
       (fraud_probability >= 0.12)::INT AS prediction, is_fraud AS actual_class
FROM {_PROBABILITIES_SUBQUERY} JOIN card_transactions USING (txn_id) WHERE holdout = 'test'"""
