"""DuckDB SQL reference implementations of the data preparation queries."""

from txnrisk.queries.common_sql import DERIVED_CTE, USABLE_PREDICATE

DERIVE_FEATURES = (
    f"WITH {DERIVED_CTE} SELECT txn_id, hour, day, log_amount FROM derived"
)

FIT_SCALER = f"""
WITH {DERIVED_CTE}
SELECT feature, count(*) AS row_count, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (
    SELECT unnest(['time_s', 'amount', 'hour', 'day']) AS feature, unnest([time_s, amount, hour, day]) AS x
    FROM derived WHERE {USABLE_PREDICATE}
) GROUP BY feature"""

CHECK_PROCESSED_SPLITS = f"""
WITH sizes AS (
    SELECT count(*) AS n, sum(is_fraud) AS p,
           ceil(n / 5) AS test_n, floor(test_n * p / n + 0.5) AS test_p,
           ceil((n - test_n) / 5) AS valid_n, floor(valid_n * (p - test_p) / (n - test_n) + 0.5) AS valid_p
    FROM card_transactions WHERE {USABLE_PREDICATE}
),
splits AS (
    SELECT unnest(['test', 'valid', 'train']) AS split_name,
           unnest([test_n, valid_n, n - test_n - valid_n])::BIGINT AS split_rows,
           unnest([test_p, valid_p, p - test_p - valid_p])::BIGINT AS frauds
    FROM sizes
)
SELECT split_name, is_fraud, row_count, split_rows, 100 * row_count / split_rows AS percentage,
       32 AS feature_count, false AS label_leaked
FROM (SELECT *, unnest([0, 1]) AS is_fraud, unnest([split_rows - frauds, frauds]) AS row_count FROM splits)
WHERE row_count > 0"""

BATCH_PREVIEWS = """
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY txn_id) - 1)::INT AS row_no, txn_id,
       count(*) OVER (PARTITION BY batch_id) AS batch_rows, time_s, amount, is_fraud
FROM card_transactions QUALIFY row_no < 100"""

ROW_POSITIONS = """
SELECT txn_id, row_number() OVER (ORDER BY txn_id) - 1 AS row_pos,
       CASE WHEN is_fraud = 1 THEN row_number() OVER (PARTITION BY is_fraud ORDER BY txn_id) - 1 END AS fraud_pos
FROM card_transactions"""
