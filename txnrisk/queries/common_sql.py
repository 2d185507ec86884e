"""Shared DuckDB SQL fragments for the reference queries."""

from txnrisk.columns import RAW_COLUMNS

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
COMPLETE_PREDICATE = "coalesce({}, false)".format(
    " AND ".join(f"isfinite({name})" for name in RAW_COLUMNS)
)
USABLE_PREDICATE = f"{COMPLETE_PREDICATE} AND is_fraud IN (0, 1)"

DERIVED_CTE = """
derived AS (
    SELECT *,
           CASE WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS log_amount,
           CASE WHEN isfinite(time_s) THEN (floor(time_s / 3600) % 24 + 24) % 24 END AS hour,
           CASE WHEN isfinite(time_s) THEN floor(time_s / 86400) END AS day
    FROM card_transactions
)"""

COUNT_COLUMNS_SQL = "true_negatives, false_positives, false_negatives, true_positives"
RATIO_COLUMNS_SQL = 'accuracy, "precision", recall, f1_score'
RATIO_EXPRS = """
    (true_positives + true_negatives)
        / (true_negatives + false_positives + false_negatives + true_positives) AS accuracy,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score,
    5000 * false_negatives + 100 * false_positives AS business_cost"""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite ASCII decimal number, returning null for invalid input."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def build_confusion_sql(threshold: str) -> str:
    """Build aggregates over ``score`` and ``label`` for the confusion matrix and its derived metrics."""
    return f"""
    count(*) FILTER (score < {threshold} AND label = 0) AS true_negatives,
    count(*) FILTER (score >= {threshold} AND label = 0) AS false_positives,
    count(*) FILTER (score < {threshold} AND label = 1) AS false_negatives,
    count(*) FILTER (score >= {threshold} AND label = 1) AS true_positives, {RATIO_EXPRS}"""


def build_auc_cte(group_by: str) -> str:
    """Build the ``areas`` CTE, which computes ROC AUC and PR AUC for each group in ``scores``."""
    return f"""
areas AS (
    SELECT {group_by}, sum(frauds + others)::BIGINT AS row_count, sum(frauds)::BIGINT AS fraud_count,
           sum(others * (caught - frauds / 2)) / nullif(sum(frauds) * sum(others), 0) AS roc_auc,
           sum(frauds * caught / flagged) / nullif(sum(frauds), 0) AS pr_auc
    FROM (
        SELECT {group_by}, sum(label) AS frauds, sum(1 - label) AS others,
               sum(sum(label)) OVER downwards AS caught, sum(count(*)) OVER downwards AS flagged
        FROM scores GROUP BY {group_by}, score
        WINDOW downwards AS (PARTITION BY {group_by} ORDER BY score DESC)
    ) GROUP BY {group_by}
)"""


def build_histogram_sql(source: str, group_by: str) -> str:
    """Build a query for monitoring counters and cumulative ``fraud_probability`` buckets over ``source``."""
    return f"""
SELECT {group_by}, bucket_no::INT AS bucket_no, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR fraud_probability <= upper_bound) AS cumulative_count,
       count(*) AS predictions_total, count(*) FILTER (fraud_probability >= 0.12) AS flags_total,
       sum(fraud_probability) AS probability_sum
FROM (
    SELECT {group_by}, fraud_probability, unnest(range(1, 12)) AS bucket_no,
           unnest([0.01, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 0.95, 0.99]::DOUBLE[]) AS upper_bound
    FROM {source}
) GROUP BY ALL"""
