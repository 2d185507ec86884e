"""Tests for parsing request bodies, pasted lists and uploads. All malformed input is synthetic."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from txnrisk.columns import INPUT_NAMES, RAW_NAMES
from txnrisk.operators import requests, uploads
from txnrisk.operators.scaling import Scaler
from txnrisk.queries.serving import encode_requests
from txnrisk.session import create_local_df
from txnrisk.sources.tables import SCHEMAS

FEATURES_JSON = json.dumps([position / 4 for position in range(32)])
ITEM_JSON = f'{{"features": {FEATURES_JSON}}}'
HALVING_SCALER = Scaler((0.0,) * 32, (2.0,) * 32)


def reference_validation(body: str | None, is_batch: bool) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_vector(value: object) -> bool:
        return isinstance(value, list) and all(
            type(x) is float and math.isfinite(x) for x in value
        )

    try:
        parsed = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return "malformed", None, None
    items = parsed if is_batch else [parsed]
    if not isinstance(items, list) or not all(
        isinstance(i, dict) and is_vector(i.get("features")) for i in items
    ):
        return "malformed", None, None
    vectors = [item["features"] for item in items]
    invalid_lengths = [len(vector) for vector in vectors if len(vector) != 32]
    return (
        ("wrong_length", vectors, f"Expected 32 features, got {invalid_lengths[0]}.")
        if invalid_lengths
        else ("ok", vectors, None)
    )


def edge_case_bodies() -> list[str | None]:
    values = [
        "null",
        "1",
        '"x"',
        f'"{FEATURES_JSON}"',
        "[]",
        "[1, null]",
        '[1, "2"]',
        "[true]",
        "[[1]]",
        "[NaN]",
        '["NaN"]',
    ]
    values += [
        "[1e999]",
        "[01]",
        "[1,]",
        "[-0, 1E2, 123456789012345678901234567890]",
        ITEM_JSON,
        f"[1, {ITEM_JSON}]",
        FEATURES_JSON,
    ]
    items = [f'{{"features": {value}}}' for value in values]
    items += [
        f'{{"features": {a}, "features": {b}}}'
        for value in values
        for a, b in ((value, FEATURES_JSON), (FEATURES_JSON, value))
    ]
    items += [f'{{"other": {value}, "features": {FEATURES_JSON}}}' for value in values]
    items += [
        ITEM_JSON.replace("f", "F"),
        ITEM_JSON.replace('"', "'"),
        ITEM_JSON.replace("f", "\\u0066"),
        f" \n{ITEM_JSON}\t",
    ]
    items += [
        f'{{"features": {FEATURES_JSON}, "\\u0066eatures": "x"}}',
        "",
        " ",
        "{}",
        "null",
        "7",
    ]
    items += [
        ITEM_JSON + suffix
        for suffix in (
            " x",
            ITEM_JSON,
            f",{ITEM_JSON}",
            "]",
            "]]",
            f"],[{ITEM_JSON}",
            f"],[{ITEM_JSON}]] x",
            ",",
        )
    ]
    bodies = (
        items
        + [f"[{item}]" for item in items]
        + [f"[{ITEM_JSON}, {item}, {ITEM_JSON}]" for item in items]
    )
    rng = random.Random(0)
    for _ in range(1500):
        body = rng.choice(
            [
                ITEM_JSON,
                f"[{ITEM_JSON},{ITEM_JSON}]",
                '{"a":{"b":[1,"c"]},"features":[1,2]}',
            ]
        )
        offset = rng.choice(
            [rng.randrange(len(body)), rng.randrange(16), len(body) - rng.randrange(4)]
        )
        bodies.append(
            body[:offset]
            + rng.choice(['"', ",", "[", "]", "{", "}", ":", "-", ""])
            + body[offset + rng.randrange(2) :]
        )
    return [*bodies, None]


def test_validation_matches_strict_json_parser(spark):
    cases = [
        (endpoint, body)
        for body in edge_case_bodies()
        for endpoint in (requests.PREDICT, requests.PREDICT_BATCH)
    ]
    validated_df = requests.validate(
        create_local_df(spark, cases, "endpoint string, body string")
    )
    for (endpoint, body), row in zip(
        cases,
        validated_df.select("status", "items", "error_message").collect(),
        strict=True,
    ):
        assert tuple(row) == reference_validation(
            body, endpoint == requests.PREDICT_BATCH
        ), (endpoint, body)


def test_request_encoding_round_trips_losslessly(spark, small_dir):
    encoded_df = encode_requests(spark, small_dir).withColumn(
        "endpoint", lit(requests.PREDICT)
    )
    rows = requests.validate(encoded_df.withColumn("text", col("body"))).collect()
    assert rows
    assert all(
        [row.features] == row.items
        and json.loads(row.text) == {"features": row.features}
        for row in rows
    )


def test_parse_pasted_assigns_status_and_scales_raw_input(spark):
    raw = ",".join(["90000"] + ["1"] * 29)
    pasted_inputs = [
        (0, "raw", raw),
        (1, "Raw", raw),
        (2, "", raw + ",4,5"),
        (3, "raw", raw + ",x"),
        (4, "raw", None),
    ]
    df = create_local_df(spark, pasted_inputs, SCHEMAS["pasted_inputs"])
    rows = requests.parse_pasted(df, HALVING_SCALER).collect()
    assert [(row.status, row.item_count) for row in rows] == [
        ("ok", 30),
        ("wrong_length", 30),
        ("ok", 32),
        ("bad_number", 31),
        ("wrong_length", 0),
    ]
    assert rows[0].features == [45000] + [0.5] * 31
    assert rows[2].features == [90000] + [1] * 29 + [4, 5]
    assert requests.parse_pasted(df.filter("paste_id > 0"), None).collect() == rows[1:]
    with pytest.raises(Exception, match="without a scaler"):
        requests.parse_pasted(df, None).collect()


def test_upload_validation_is_all_or_nothing(spark):
    header = ",".join(RAW_NAMES)
    line = ",".join(["2"] * 30)
    files = [
        [
            "",
            f'note,{header},"Class",Time',
            "",
            f'"a, ""b""",{line}, 1.0 ,x',
            f",{line},2,",
        ],
        [",".join(reversed(INPUT_NAMES)), ",".join(f'" {n}"' for n in range(32))],
        [
            header,
            line,
            line + ",",
            line[:-1] + "1e999",
            line[:-1] + '"2',
            line[:-1] + "\t2",
        ],
        [header],
        [header.replace("V2,", "v2,").replace("Amount", " Amount"), line],
        ["", ""],
    ]
    lines = [
        (upload_id, 700 * n - 9, text)
        for upload_id, file_lines in enumerate(files)
        for n, text in enumerate(file_lines)
    ]
    parsed_df = uploads.parse_lines(
        create_local_df(spark, lines, SCHEMAS["upload_lines"])
    )
    validation_results = (
        uploads.build_validation_results(parsed_df)
        .orderBy("upload_id")
        .drop("upload_id", "missing_processed")
        .collect()
    )
    assert list(map(tuple, validation_results)) == [
        (uploads.RAW_FORMAT, "", 2, 0, True),
        (uploads.PROCESSED_FORMAT, "", 1, 0, True),
        (uploads.RAW_FORMAT, "", 5, 4, False),
        (uploads.RAW_FORMAT, "", 0, 0, False),
        (None, "V2,Amount", 1, None, False),
        (None, header, 0, None, False),
    ]
    rows = (
        uploads.extract_accepted_rows(parsed_df, HALVING_SCALER)
        .orderBy("upload_id", "line_no")
        .collect()
    )
    assert [row.actual_class for row in rows] == [1, None, None]
    assert [row.features for row in rows] == [[1] * 30 + [0, 0]] * 2 + [
        list(range(31, -1, -1))
    ]


def test_prepare_frame_infers_format_from_column_names(spark):
    df = spark.range(1).select(
        *(lit("4").alias(name) for name in ("extra", *INPUT_NAMES)),
        lit(1).alias("Class"),
    )
    assert tuple(uploads.prepare_frame(df, None).first()) == (
        uploads.PROCESSED_FORMAT,
        [4] * 32,
        1,
    )
    expected_raw = (uploads.RAW_FORMAT, [2] * 30 + [0, 0], 1)
    assert (
        tuple(uploads.prepare_frame(df.drop("Day"), HALVING_SCALER).first())
        == expected_raw
    )
    assert (
        tuple(
            uploads.prepare_frame(df, HALVING_SCALER, layout=uploads.RAW_FORMAT).first()
        )
        == expected_raw
    )
    for input_df in (df, df.drop("Day")):
        assert (
            uploads.prepare_frame(input_df.withColumn("V1", lit("n/a")), HALVING_SCALER)
            .first()
            .features[1]
            is None
        )
    with pytest.raises(ValueError, match="without a scaler"):
        uploads.prepare_frame(df.drop("Day"), None)
    with pytest.raises(ValueError, match="V7"):
        uploads.prepare_frame(df.drop("V7"), HALVING_SCALER)
