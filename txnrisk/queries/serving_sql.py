"""DuckDB SQL for the scoring and validation queries."""

from txnrisk.columns import INPUT_NAMES, PROCESSED_COLUMNS, RAW_NAMES
from txnrisk.queries.common_sql import (
    COMPLETE_PREDICATE,
    RAW_COLUMNS_SQL,
    parse_decimal_sql,
)

PREDICTION_EXPRS = """
    fraud_probability, (fraud_probability >= 0.12)::INT AS prediction,
    CASE WHEN fraud_probability >= 0.8 THEN 'high' WHEN fraud_probability >= 0.12 THEN 'medium'
         WHEN fraud_probability IS NOT NULL THEN 'low' END AS risk_level,
    CASE WHEN fraud_probability IS NOT NULL THEN 0.12::DOUBLE END AS threshold"""

_SCALER_CTE = """
scaler AS (
    SELECT list(center ORDER BY feature_pos) AS centers, list(spread ORDER BY feature_pos) AS spreads
    FROM serving_features
)"""

# Builds the scaled feature vector from the 30 raw values in ``numbers``. The enclosing query must also read ``scaler``.
_SCALED_FEATURES_EXPR = """
    list_transform(numbers || [(floor(numbers[1] / 3600) % 24 + 24) % 24, floor(numbers[1] / 86400)],
                   lambda x, i: (x - centers[i]) / spreads[i])"""


def build_scoring_cte(join_keys: str) -> str:
    """Build the ``scored`` CTE, which applies the stored model to ``inputs.features`` to add a fraud probability."""
    return f"""
walk AS (
    SELECT {join_keys}, unnest((SELECT list(DISTINCT tree_no) FROM serving_trees)) AS tree_no, 0::BIGINT AS node_no
    FROM inputs WHERE features IS NOT NULL
    UNION ALL
    SELECT {join_keys}, tree_no, if(features[feature_pos + 1] < cut, left_no, right_no)
    FROM walk JOIN serving_trees USING (tree_no, node_no) JOIN inputs USING ({join_keys}) WHERE feature_pos >= 0
),
scored AS (
    SELECT * FROM inputs LEFT JOIN (
        SELECT {join_keys}, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_no))) AS fraud_probability
        FROM walk JOIN serving_trees USING (tree_no, node_no) WHERE feature_pos < 0 GROUP BY {join_keys}
    ) USING ({join_keys})
)"""


def _build_summary_sql(group_column: str, label_column: str) -> str:
    return f"""
SELECT {group_column}, count(*) AS total_rows, count(prediction) AS scored_rows,
       count(*) FILTER (prediction = 1) AS flagged_rows, flagged_rows / nullif(scored_rows, 0) AS flag_rate,
       count(prediction) FILTER ({label_column} IN (0, 1)) AS labelled_rows,
       count(*) FILTER (prediction = {label_column}) AS correct_rows, correct_rows / nullif(labelled_rows, 0) AS accuracy
FROM (SELECT {group_column}, {label_column}, {PREDICTION_EXPRS} FROM scored) GROUP BY {group_column}"""


SCORED_TRANSACTIONS_CTE = f"""{_SCALER_CTE},
inputs AS MATERIALIZED (
    SELECT txn_id, batch_id, is_fraud, CASE WHEN {COMPLETE_PREDICATE} THEN {_SCALED_FEATURES_EXPR} END AS features
    FROM (SELECT *, [{RAW_COLUMNS_SQL}] AS numbers FROM card_transactions), scaler
), {build_scoring_cte("txn_id")}"""

SCORE_TRANSACTIONS = f"""
WITH RECURSIVE {SCORED_TRANSACTIONS_CTE}
SELECT txn_id, batch_id, if(features IS NULL, 'incomplete', 'ok') AS status, {PREDICTION_EXPRS} FROM scored"""

BATCH_SUMMARY = f"WITH RECURSIVE {SCORED_TRANSACTIONS_CTE} {_build_summary_sql('batch_id', 'is_fraud')}"

SCORE_PASTED_INPUTS = rf"""
WITH RECURSIVE {_SCALER_CTE},
parsed AS (
    SELECT paste_id, input_mode,
           string_split(replace(coalesce(pasted_text, ''), chr(10), ''), ',')
               .list_transform(lambda item: regexp_replace(item, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
               .list_filter(lambda item: item <> '')
               .list_transform(lambda item: {parse_decimal_sql("item")}) AS numbers,
           len(numbers)::INT AS item_count,
           CASE WHEN coalesce(list_count(numbers), 0) < item_count THEN 'bad_number'
                WHEN item_count <> if(input_mode = 'raw', 30, 32) THEN 'wrong_length' ELSE 'ok' END AS status
    FROM pasted_inputs
),
inputs AS MATERIALIZED (
    SELECT paste_id, status, item_count,
           CASE WHEN status <> 'ok' THEN NULL WHEN input_mode = 'raw' THEN {_SCALED_FEATURES_EXPR} ELSE numbers END AS features
    FROM parsed, scaler
), {build_scoring_cte("paste_id")}
SELECT paste_id, status, item_count, features, {PREDICTION_EXPRS} FROM scored"""

_UPLOADS_CTE = f"""
lines AS (
    SELECT upload_id, line_no, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) = 1 AS is_header,
           regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS raw_fields,
           regexp_full_match(raw_fields[-1], '"([^"]|"")*') AS unclosed,
           list_transform(raw_fields, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM upload_lines WHERE line_text <> ''
),
layouts AS (
    SELECT upload_id, coalesce(fields, []) AS names,
           list_filter({list(INPUT_NAMES)}, lambda name: NOT list_contains(names, name)) AS no_processed,
           list_filter({list(RAW_NAMES)}, lambda name: NOT list_contains(names, name)) AS no_raw,
           CASE WHEN no_processed = [] THEN 'processed_32_features'
                WHEN no_raw = [] THEN 'raw_30_features_scaled' END AS detected_format,
           if(no_processed = [], {list(INPUT_NAMES)}, {list(RAW_NAMES)}) AS needed
    FROM (SELECT DISTINCT upload_id FROM upload_lines) LEFT JOIN (SELECT * FROM lines WHERE is_header) USING (upload_id)
),
data AS (
    SELECT upload_id, line_no, detected_format,
           list_transform(needed, lambda name: trim(fields[list_position(names, name)], ' '))
               .list_transform(lambda field: {parse_decimal_sql("field")}) AS numbers,
           {parse_decimal_sql("trim(fields[list_position(names, 'Class')], ' ')")} AS label,
           unclosed OR len(fields) <> len(names) OR list_count(numbers) < len(needed) AS is_bad
    FROM lines JOIN layouts USING (upload_id) WHERE NOT is_header
),
verdicts AS (
    SELECT upload_id, detected_format, coalesce(array_to_string(no_processed, ','), '') AS missing_processed,
           coalesce(array_to_string(no_raw, ','), '') AS missing_raw, coalesce(found, 0) AS data_lines,
           CASE WHEN detected_format IS NOT NULL THEN coalesce(bad, 0) END AS bad_lines,
           coalesce(data_lines > 0 AND bad_lines = 0, false) AS accepted
    FROM layouts LEFT JOIN (
        SELECT upload_id, count(*) AS found, count(*) FILTER (is_bad) AS bad FROM data GROUP BY upload_id
    ) USING (upload_id)
)"""

_SCORED_UPLOADS_CTE = f"""{_SCALER_CTE}, {_UPLOADS_CTE},
inputs AS MATERIALIZED (
    SELECT upload_id, line_no, detected_format, if(len(numbers) = 32, numbers, {_SCALED_FEATURES_EXPR}) AS features,
           CASE WHEN label IN (0, 1) THEN label::INT END AS actual_class
    FROM data, scaler WHERE upload_id IN (SELECT upload_id FROM verdicts WHERE accepted)
), {build_scoring_cte("upload_id, line_no")}"""

VALIDATE_UPLOADS = f"WITH {_UPLOADS_CTE} SELECT * FROM verdicts"

SCORE_UPLOADS = f"""
WITH RECURSIVE {_SCORED_UPLOADS_CTE}
SELECT upload_id, line_no, detected_format, features, {PREDICTION_EXPRS}, actual_class FROM scored"""

UPLOAD_SUMMARY = f"""
WITH RECURSIVE {_SCORED_UPLOADS_CTE} SELECT * EXCLUDE (total_rows) FROM ({_build_summary_sql("upload_id", "actual_class")})"""

_REQUESTS_CTE = """
unpacked AS (
    SELECT request_id, endpoint, received_at, replica_name, if(json_valid(body), body, 'null')::JSON AS document,
           CASE WHEN endpoint <> '/predict-batch' THEN [document]
                WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items,
           list_transform(items, lambda item: CASE WHEN json_type(item, '$.features') = 'ARRAY' THEN list_transform(
               json_extract(item, '$.features[*]'),
               lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(x AS DOUBLE))
                              THEN try_cast(x AS DOUBLE) END
           ) END) AS vectors,
           len(list_filter(vectors, lambda v: v IS NULL OR coalesce(list_count(v), 0) < len(v))) = 0 AS well_formed,
           len(list_filter(vectors, lambda v: len(v) <> 32)[1]) AS wrong
    FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint IN ('/predict', '/explain', '/predict-batch'))
),
requests AS (
    SELECT *, CASE WHEN well_formed IS NOT TRUE THEN 'malformed' WHEN wrong IS NULL THEN 'ok'
                   ELSE 'wrong_length' END AS status,
           CASE WHEN well_formed THEN len(vectors)::INT END AS item_count,
           CASE WHEN well_formed THEN 'Expected 32 features, got ' || wrong || '.' END AS error_message
    FROM unpacked
),
request_items AS (
    SELECT request_id, unnest(range(item_count))::INT AS item_no, item_count, endpoint, received_at, replica_name,
           unnest(vectors) AS features
    FROM requests WHERE status = 'ok'
)"""

SCORED_REQUESTS_CTE = f"{_REQUESTS_CTE}, inputs AS MATERIALIZED (SELECT * FROM request_items), {build_scoring_cte('request_id, item_no')}"

VALIDATE_REQUESTS = f"WITH {_REQUESTS_CTE} SELECT request_id, endpoint, status, item_count, error_message FROM requests"

DECODE_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, item_no, endpoint, received_at,
       {", ".join(f"features[{index}] AS {name}" for index, name in enumerate(PROCESSED_COLUMNS, 1))}
FROM request_items"""

SCORE_SINGLE_REQUESTS = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, status, error_message, {PREDICTION_EXPRS}
FROM requests LEFT JOIN scored USING (request_id) WHERE requests.endpoint = '/predict'"""

SCORE_BATCH_REQUESTS = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, item_no, item_count, {PREDICTION_EXPRS} FROM scored WHERE endpoint = '/predict-batch'"""
