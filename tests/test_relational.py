"""Tests for skew-resistant operators: summary joins, running totals, row positions and quantiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from txnrisk.operators.positions import row_at, running_totals, with_positions
from txnrisk.operators.quantiles import approximate_quantiles, exact_quantiles
from txnrisk.operators.relational import join_group_summary
from txnrisk.operators.rows import join_labels, preview_groups, separate_labels
from txnrisk.session import create_local_df


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_broadcast_and_salted_summary_joins_match_plain_join(spark, broadcast_bytes):
    df = spark.range(3000).withColumn(
        "group", when(col("id") % 3 == 0, -1).otherwise(col("id") % 40)
    )
    joined_df = join_group_summary(
        df, df.groupBy("group").count(), ["group"], broadcast_bytes
    )
    assert ("salt" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert sorted(joined_df.collect()) == sorted(
        df.join(df.groupBy("group").count(), "group").collect()
    )


def test_running_totals_split_skewed_group_into_small_window_partitions(spark):
    rng = np.random.default_rng(0)
    table = pa.table(
        {
            "group": rng.choice(4, 8000, p=[0.9, 0.05, 0.049, 0.001]),
            "at": rng.normal(size=8000) ** 9,
        }
    )
    totals = running_totals(
        spark.createDataFrame(table), ["group"], "at", {"seen": lit(1)}
    ).toPandas()
    assert (totals.seen == totals.groupby("group")["at"].rank()).all()
    assert len(totals) == 8000
    assert totals.groupby(["group", "range_no"]).size().max() < 800


def test_positions_distinguish_keys_that_are_equal_as_doubles(spark):
    keys = [2**62 + 1, -5, 2**62, 0, 2**62 + 2]
    df = create_local_df(
        spark, zip(keys, [1, None, 1, -1, 0]), "txn_id bigint, is_fraud int"
    )
    positions = (
        with_positions(df).orderBy("txn_id").select("row_pos", "fraud_pos").collect()
    )
    assert list(map(tuple, positions)) == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 1),
        (4, None),
    ]
    assert row_at(df, 1).first().txn_id == 0
    assert row_at(df, 1, frauds_only=True).first().txn_id == 2**62 + 1
    assert row_at(df, 5).isEmpty()
    assert with_positions(df.limit(0)).isEmpty()


def test_preview_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id AS txn_id", "id % 2 AS batch_id")
    plan_lines = get_physical_plan(preview_groups(df, "batch_id")).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_labels_can_be_separated_and_rejoined(spark):
    df = create_local_df(
        spark, [(1, 9.0, 0), (2, 8.0, 1)], "txn_id bigint, amount double, is_fraud int"
    )
    features_df, labels_df = separate_labels(df)
    joined_df = join_labels(features_df, labels_df.where("txn_id = 2"))
    assert sorted(map(tuple, joined_df.collect())) == [(1, 9, None), (2, 8, 1)]


@pytest.fixture(scope="module")
def samples() -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    return [
        rng.standard_cauchy(60_001),
        np.sort(rng.random(30_002)),
        np.where(rng.random(20_000) < 0.4, 1.0, rng.exponential(size=20_000)),
        np.repeat([0.0, 1.0, 2.0, 3.0], 2500),
        rng.random(4000),
        np.array([2.0, 1.0]),
        np.array([7.0]),
    ]


@pytest.fixture(scope="module")
def values(spark, samples):
    groups = np.repeat(np.arange(len(samples)), list(map(len, samples)))
    return spark.createDataFrame(
        pa.table({"group": groups, "value": np.concatenate(samples)})
    )


def test_exact_quantiles_match_numpy(samples, values):
    probabilities = {
        "low": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "near": 0.5005,
        "p75": 0.75,
        "high": 1.0,
    }
    actual = sorted(exact_quantiles(values, ["group"], probabilities).collect())
    expected = [np.quantile(sample, list(probabilities.values())) for sample in samples]
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-12)


def test_approximate_quantiles_stay_within_rank_error_bound(samples, values):
    rows = approximate_quantiles(values, ["group"], [25, 50, 75]).collect()
    assert len(rows) == 3 * len(samples)
    for row in rows:
        sample = samples[row.group]
        probability = row.percent / 100
        assert row.value_count == len(sample)
        assert (sample < row.estimate).sum() <= (probability + 0.001) * len(sample) + 1
        assert (sample <= row.estimate).sum() >= (probability - 0.001) * len(sample) - 1
