"""The JSON form of scoring requests: ``{"features": [numbers]}``, or an array of such items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    crc32,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_count,
    size,
    struct,
    to_json,
    when,
)

from txnrisk.functions.numbers import only_finite

ITEM_SCHEMA = "struct<features: array<double>>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_ARRAY_PATTERN = r"\A\[[-+0-9.eE,]*+\]\z"


def encode_item(features: Column) -> Column:
    """Serialize a feature vector as a JSON request body. The doubles round-trip exactly."""
    return to_json(struct(features.alias("features")))


def _wrap_with_checksum(body: Column, is_batch: Column) -> Column:
    """Wrap the body as ``[items, [sentinel]]``, where the sentinel is an extra item holding the body's checksum.

    ``from_json`` stops after the first value and would ignore trailing text. A body that is not
    exactly one JSON value corrupts or displaces the sentinel.
    """
    items = when(is_batch, body).otherwise(concat(lit("["), body, lit("]")))
    return concat(
        lit("["), items, lit(',[{"features":['), crc32(body).cast("string"), lit("]}]]")
    )


def parse_body(body: Column, is_batch: Column) -> Column:
    """Parse a request body using the item schema. Pass the result to ``extract_feature_vectors``."""
    return from_json(
        _wrap_with_checksum(body, is_batch),
        f"array<array<{ITEM_SCHEMA}>>",
        _STRICT_JSON,
    )


def _last_features_are_numeric(wrapped_body: Column) -> Column:
    """Check that each item's last ``features`` value is a numeric array and earlier duplicates are valid JSON.

    A typed parse silently skips values it cannot convert and keeps the last one that it can.
    """
    untyped_items = get(
        from_json(
            wrapped_body, "array<array<struct<features: variant>>>", _STRICT_JSON
        ),
        0,
    )
    all_numeric = forall(
        untyped_items,
        lambda item: to_json(item["features"]).rlike(_NUMBER_ARRAY_PATTERN),
    )
    return json_array_length(wrapped_body).isNotNull() & all_numeric


def extract_feature_vectors(parsed: Column, body: Column, is_batch: Column) -> Column:
    """Return each item's feature vector, or null if the body is malformed. Vector length is not validated."""
    vectors = get(parsed, 0)["features"]
    checksum = get(get(get(parsed, 1), 0)["features"], 0)
    may_have_duplicate_keys = (
        regexp_count(body, lit('"features"')) > size(vectors)
    ) | body.contains("\\u00")
    well_formed = (
        (size(parsed) == 2)
        & (checksum == crc32(body))
        & (is_batch | (size(vectors) == 1))
        & forall(vectors, only_finite)
        & (
            ~may_have_duplicate_keys
            | _last_features_are_numeric(_wrap_with_checksum(body, is_batch))
        )
    )
    return when(well_formed, vectors)
