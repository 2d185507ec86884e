"""DuckDB SQL for computing class weights."""

from txnrisk.queries.common_sql import USABLE_PREDICATE

CLASS_WEIGHTS = f"""
SELECT is_fraud, class_rows, class_rows / n AS class_share, n / (2 * class_rows) AS balanced_weight,
       if(is_fraud = 1, (n - frauds) / frauds, 1) AS positive_weight,
       (n - frauds) / nullif(frauds, 0) AS imbalance_ratio
FROM (
    SELECT is_fraud, count(*) AS class_rows, sum(count(*)) OVER () AS n, sum(sum(is_fraud)) OVER () AS frauds
    FROM card_transactions WHERE {USABLE_PREDICATE} GROUP BY is_fraud
)"""
