"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import csv
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.samples import NAN
from txnrisk.functions import decisions, features, numbers
from txnrisk.functions.metrics import CONFUSION_COUNTS, Costs, compute_ratio_metrics
from txnrisk.session import create_local_df


def evaluate(spark, values, data_type, *expressions):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    rows = df.select(*(expression(col("x")) for expression in expressions)).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def test_hours_and_days_round_down(spark):
    times = [0.0, 3599.0, 3600.0, 86400.0, -1.0, -86400.0, -1e-9, 1e300]
    actual = evaluate(spark, times, "double", features.hour_of, features.day_of)
    assert actual[:7] == [(0, 0), (0, 0), (1, 0), (0, 1), (23, -1), (0, -1), (23, -1)]
    assert math.copysign(1, actual[5][0]) == 1
    assert actual[7] == (math.floor(1e300 / 3600) % 24, 1e300 / 86400)


@pytest.mark.parametrize(
    ("threshold", "probabilities", "expected"),
    [
        (
            0.12,
            [0.11, 0.12, 0.8, None, NAN],
            [(0, "low"), (1, "medium"), (1, "high"), (None, None), (None, None)],
        ),
        (0.9, [0.85], [(0, "high")]),
    ],
)
def test_flags_and_risk_levels(spark, threshold, probabilities, expected):
    rules = (
        lambda p: decisions.apply_threshold(p, threshold),
        lambda p: decisions.risk_level(p, threshold),
    )
    assert evaluate(spark, probabilities, "double", *rules) == expected


def test_deployment_threshold_prefers_cost_then_f1_then_default(spark):
    trials_df = create_local_df(
        spark,
        [(0.12, 0.4), (NAN, 0.4), (None, None)],
        "best_cost_threshold double, best_f1_threshold double",
    )
    assert list(
        map(tuple, trials_df.select(*decisions.select_deployment_threshold()).collect())
    ) == [
        (0.12, "best_cost_threshold"),
        (0.4, "best_f1_threshold"),
        (0.5, "default_0.5"),
    ]


def test_ratio_metrics_and_cost_from_confusion_counts(spark):
    counts_df = create_local_df(
        spark,
        [(56851, 13, 14, 84), (5, 0, 0, 0)],
        ", ".join(f"{name} bigint" for name in CONFUSION_COUNTS),
    )
    typical_row, no_positives_row = counts_df.select(
        *compute_ratio_metrics().values(), Costs().total(), Costs(1, 2).total()
    ).collect()
    assert tuple(typical_row) == pytest.approx(
        (0.999526, 0.865979, 0.857143, 0.861538, 71300, 40), abs=1e-6
    )
    assert tuple(no_positives_row) == (1, 0, 0, 0, 0, 0)


def test_min_max_scale_handles_extreme_and_zero_ranges(spark):
    scaled = evaluate(
        spark,
        [-1e308, 0.0, 1e308, None],
        "double",
        lambda x: numbers.min_max_scale(x, lit(-1e308), lit(1e308)),
    )
    assert scaled == [0, 0.5, 1, None]
    assert evaluate(
        spark, [3.0], "double", lambda x: numbers.min_max_scale(x, x, x)
    ) == [0]
