"""DuckDB SQL for the data profiling queries."""

from txnrisk.columns import RAW_COLUMNS, V_COLUMNS
from txnrisk.queries.common_sql import DERIVED_CTE

_DATA_COLUMNS = (*RAW_COLUMNS, "is_fraud")
_CORRELATED_COLUMNS = (*_DATA_COLUMNS, "log_amount", "hour", "day")


def _build_unpivot_cte(columns: tuple[str, ...]) -> str:
    return f"""
WITH {DERIVED_CTE},
cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT txn_id, is_fraud, unnest({list(columns)}) AS name, unnest(range({len(columns)})) AS place,
               unnest([{", ".join(columns)}]::DOUBLE[]) AS raw
        FROM derived
    )
)"""


def _build_rank_sql(measure: str, partition_clause: str = "") -> str:
    return ", ".join(
        f"""CASE WHEN {measure} IS NOT NULL
                 THEN row_number() OVER ({partition_clause} ORDER BY round({measure}, 9) {direction} NULLS LAST, place)
            END::INT AS {alias}"""
        for alias, direction in (("high_rank", "DESC"), ("low_rank", "ASC"))
    )


_SUMMARY_STATS_EXPRS = """
    count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value"""

_MEAN_GAPS_CTE = """
gaps AS (
    SELECT name AS feature, avg(x) FILTER (is_fraud = 0) AS non_fraud_mean, avg(x) FILTER (is_fraud = 1) AS fraud_mean,
           abs(fraud_mean - non_fraud_mean) AS absolute_difference,
           row_number() OVER (ORDER BY absolute_difference DESC NULLS LAST, place)::INT AS gap_rank
    FROM cells GROUP BY name, place
)"""

_BINS_CTE = """
ranges AS (
    SELECT name, is_fraud, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM cells WHERE is_fraud IN (0, 1) AND x IS NOT NULL GROUP BY name, is_fraud
),
filled AS (
    SELECT name, is_fraud, least(99, floor((x - lo) / (hi - lo) * 100)) AS bin_no, count(*) AS found
    FROM cells JOIN ranges USING (name, is_fraud) WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT name, is_fraud, bin_no::INT AS bin_no, lo AS range_low, (hi - lo) / 100 AS bin_width,
           coalesce(found, 0) AS row_count, row_count / (n * bin_width) AS density
    FROM (SELECT *, unnest(range(100)) AS bin_no FROM ranges) LEFT JOIN filled USING (name, is_fraud, bin_no)
)"""

_LABEL_CORRELATIONS = f"""{_build_unpivot_cte(_CORRELATED_COLUMNS)}
SELECT name AS feature, nullif(corr(x, is_fraud), 'NaN') AS correlation, {_build_rank_sql("correlation")}
FROM cells GROUP BY name, place"""

COLUMN_OVERVIEW = f"""{_build_unpivot_cte(("txn_id", "batch_id", *_DATA_COLUMNS))}
SELECT name AS column_name, place::INT AS column_no,
       CASE WHEN place < 2 THEN 'bigint' WHEN name = 'is_fraud' THEN 'int' ELSE 'double' END AS data_type,
       count(*) AS row_count, count(*) FILTER (NOT isnan(raw)) AS present_count,
       row_count - present_count AS missing_count, 100 * missing_count / row_count AS missing_percentage,
       CASE WHEN missing_count > 0 THEN row_number() OVER (ORDER BY missing_count DESC, place) END::INT AS missing_rank
FROM cells GROUP BY name, place"""

DESCRIBE_COLUMNS = f"{_build_unpivot_cte(_DATA_COLUMNS)} SELECT name AS column_name, {_SUMMARY_STATS_EXPRS} FROM cells GROUP BY name"

DESCRIBE_BY_CLASS = f"""{_build_unpivot_cte(("amount",))}
SELECT is_fraud, {_SUMMARY_STATS_EXPRS} FROM cells WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

CLASS_DISTRIBUTION = """
SELECT is_fraud, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

DUPLICATE_COUNT = f"""
SELECT count(*) AS row_count,
       count(DISTINCT list_transform([{", ".join(_DATA_COLUMNS)}], lambda x: nullif(x, 'NaN') + 0.0)) AS distinct_count,
       row_count - distinct_count AS duplicate_count,
       100 * duplicate_count / nullif(row_count, 0) AS duplicate_percentage
FROM card_transactions"""

PROFILE_TRANSACTIONS = f"""
SELECT 'class_distribution' AS report, is_fraud::VARCHAR AS item, unnest(['count', 'percentage']) AS statistic,
       unnest([row_count, percentage]) AS value
FROM ({CLASS_DISTRIBUTION})
UNION ALL
SELECT 'amount_by_class', is_fraud::VARCHAR, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([value_count, mean, std, min_value, p25, p50, p75, max_value])
FROM ({DESCRIBE_BY_CLASS})
UNION ALL
SELECT 'label_correlation', feature, 'pearson', correlation FROM ({_LABEL_CORRELATIONS})"""

EXTREME_CORRELATIONS = (
    f"SELECT * FROM ({_LABEL_CORRELATIONS}) WHERE high_rank <= 10 OR low_rank <= 10"
)

AMOUNT_HISTOGRAMS = f"""{_build_unpivot_cte(("amount", "log_amount"))}, {_BINS_CTE}
SELECT is_fraud, name AS measure, bin_no, range_low, bin_width, row_count FROM bins"""

AMOUNT_BOXPLOT = """
WITH amounts AS (SELECT is_fraud, amount FROM card_transactions WHERE is_fraud IN (0, 1) AND isfinite(amount)),
boxes AS (
    SELECT is_fraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM amounts GROUP BY is_fraud
),
whiskers AS (
    SELECT is_fraud, q1, median, q3,
           least(q1, min(amount) FILTER (amount >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
           greatest(q3, max(amount) FILTER (amount <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
    FROM amounts JOIN boxes USING (is_fraud) GROUP BY is_fraud, q1, median, q3
)
SELECT is_fraud, count(*) AS value_count, whisker_low, q1, median, q3, whisker_high,
       count(*) FILTER (amount NOT BETWEEN whisker_low AND whisker_high) AS outlier_count
FROM amounts JOIN whiskers USING (is_fraud) GROUP BY ALL"""

HOURLY_FRAUD_PROFILE = f"""
WITH {DERIVED_CTE}
SELECT hour::INT AS hour, count(*) FILTER (is_fraud = 0) AS non_fraud_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count, 100 * fraud_count / count(*) AS fraud_percentage
FROM derived WHERE is_fraud IN (0, 1) AND hour IS NOT NULL GROUP BY derived.hour"""

CLASS_MEAN_GAPS = (
    f"{_build_unpivot_cte(V_COLUMNS)}, {_MEAN_GAPS_CTE} SELECT * FROM gaps"
)

TOP_FEATURE_DENSITIES = f"""{_build_unpivot_cte(V_COLUMNS)}, {_MEAN_GAPS_CTE}, {_BINS_CTE}
SELECT name AS feature, * EXCLUDE (name) FROM bins WHERE name IN (SELECT feature FROM gaps WHERE gap_rank <= 8)"""

CORRELATION_MATRIX = f"""{_build_unpivot_cte(_CORRELATED_COLUMNS)},
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, b.place, count(a.x + b.x) AS pair_count,
           nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM cells a JOIN cells b USING (txn_id) GROUP BY ALL
)
SELECT * EXCLUDE (place), {_build_rank_sql("correlation", "PARTITION BY column_a")} FROM pairs"""

SKEWNESS_PROFILE = f"""{_build_unpivot_cte((*RAW_COLUMNS, "log_amount", "hour", "day"))},
shapes AS (
    SELECT name AS feature, place, count(x) AS value_count,
           CASE WHEN value_count < 3 THEN NULL WHEN min(x) = max(x) THEN 0
                ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(value_count * (value_count - 1)) / (value_count - 2)
           END AS skewness
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY name) AS d FROM cells) GROUP BY name, place
)
SELECT * EXCLUDE (place), {_build_rank_sql("skewness")} FROM shapes"""
