"""DuckDB SQL for the champion model's test metrics."""

from txnrisk.queries.common_sql import (
    COUNT_COLUMNS_SQL,
    RATIO_COLUMNS_SQL,
    build_auc_cte,
    build_confusion_sql,
)
from txnrisk.queries.serving_sql import SCORED_TRANSACTIONS_CTE
from txnrisk.queries.tracking_sql import TRIALS_CTE

FINALIZE_CHAMPION = f"""
WITH RECURSIVE {SCORED_TRANSACTIONS_CTE}, {TRIALS_CTE},
chosen AS (SELECT * FROM eligible WHERE model_name = 'weighted_boosting' ORDER BY standing LIMIT 1),
scores AS (
    SELECT 'weighted_boosting' AS model_name, is_fraud AS label, fraud_probability AS score
    FROM scored WHERE is_fraud IN (0, 1) AND features IS NOT NULL
), {build_auc_cte("model_name")},
counted AS (
    SELECT model_name, {build_confusion_sql("deployment_threshold")}
    FROM scores JOIN chosen USING (model_name) GROUP BY model_name
)
SELECT model_name AS champion_model_name, run_id, trial_number AS selected_trial_number,
       objective_pr_auc AS validation_objective_pr_auc, deployment_threshold, threshold_source,
       {RATIO_COLUMNS_SQL}, roc_auc, pr_auc, {COUNT_COLUMNS_SQL}, business_cost
FROM chosen JOIN counted USING (model_name) JOIN areas USING (model_name)"""
