"""Validate and parse scoring requests and pasted number lists. Invalid input gets a status instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from txnrisk.columns import FEATURE_COUNT, FEATURES_COLUMN, RAW_COLUMNS
from txnrisk.functions.numbers import only_finite
from txnrisk.functions.payloads import extract_feature_vectors, parse_body
from txnrisk.functions.text import list_items, parse_decimal
from txnrisk.operators.relational import with_columns_computed_once
from txnrisk.operators.scaling import Scaler, model_inputs

PREDICT = "/predict"
PREDICT_BATCH = "/predict-batch"
EXPLAIN = "/explain"
SCORING_ENDPOINTS = (PREDICT, PREDICT_BATCH, EXPLAIN)


def deduplicate_requests(
    log_df: DataFrame, endpoints: Sequence[str] = SCORING_ENDPOINTS
) -> DataFrame:
    """Return the deduplicated requests to ``endpoints``. Rows that share a ``request_id`` are assumed identical.

    Streaming state holds only the ids and never expires them, so duplicates are dropped however late they arrive.
    """
    requests_df = log_df.filter(col("endpoint").isin(*endpoints))
    return (
        requests_df.dropDuplicates(["request_id"])
        if log_df.isStreaming
        else requests_df.distinct()
    )


def validate(requests_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``items`` and add ``status``, ``item_count`` and ``error_message``.

    The status is ``malformed`` if parsing fails, ``wrong_length`` if any item does not have 32 numbers, else ``ok``.
    """
    body = col("body")
    is_batch = col("endpoint") == PREDICT_BATCH
    items = col("items")
    parsed_df = with_columns_computed_once(
        requests_df, parsed=parse_body(body, is_batch)
    )
    items_df = with_columns_computed_once(
        parsed_df, items=extract_feature_vectors(col("parsed"), body, is_batch)
    ).drop("parsed", "body")
    invalid_length = get(
        array_remove(transform(items, lambda item: size(item)), FEATURE_COUNT), 0
    )
    return items_df.withColumns(
        {
            "status": when(items.isNull(), "malformed")
            .when(invalid_length.isNull(), "ok")
            .otherwise("wrong_length"),
            "item_count": array_size(items),
            "error_message": concat(
                lit(f"Expected {FEATURE_COUNT} features, got "),
                invalid_length.cast("string"),
                lit("."),
            ),
        }
    )


def explode_items(validated_df: DataFrame) -> DataFrame:
    """Explode each valid request into one row per item, with a 0-based ``item_no`` and ``features``.

    A rejected or empty request produces a single row in which both columns are null.
    """
    items = posexplode_outer(when(col("status") == "ok", col("items")))
    return validated_df.select("*", items.alias("item_no", FEATURES_COLUMN)).drop(
        "items"
    )


def accepted_items(validated_df: DataFrame) -> DataFrame:
    """Return the rows of ``explode_items`` that can be scored."""
    return explode_items(validated_df).filter(col("item_no").isNotNull())


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the rejection ``reason``."""
    reason = coalesce(
        "error_message", lit("The body does not match the request schema.")
    )
    return validated_df.filter(col("status") != "ok").select(
        "request_id", "received_at", "endpoint", "status", reason.alias("reason")
    )


def parse_pasted(pasted_df: DataFrame, scaler: Scaler | None) -> DataFrame:
    """Parse ``pasted_text`` into ``status``, ``item_count`` and, for valid lists, ``features``.

    Mode ``raw`` expects 30 values and scales them; any other mode expects the 32 model inputs and uses them as is.
    """
    is_raw = col("input_mode") == "raw"
    values = col("values")
    expected_length = when(is_raw, len(RAW_COLUMNS)).otherwise(FEATURE_COUNT)
    status = (
        when(~only_finite(values), "bad_number")
        .when(size(values) != expected_length, "wrong_length")
        .otherwise("ok")
    )
    parsed_df = with_columns_computed_once(
        pasted_df, values=transform(list_items(col("pasted_text")), parse_decimal)
    )
    return (
        with_columns_computed_once(parsed_df, status=status, item_count=size(values))
        .withColumn(
            FEATURES_COLUMN,
            when(col("status") == "ok", model_inputs("values", is_raw, scaler)),
        )
        .drop("values", "pasted_text")
    )
