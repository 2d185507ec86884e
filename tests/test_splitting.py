"""Tests for exact stratified splits and feature scaling."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tests.samples import collect_sorted_by_key, generate_transaction_rows
from txnrisk.operators import splitting
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.splitting import ClassCounts, split_and_scale, stratified_split
from txnrisk.session import create_local_df
from txnrisk.sources.tables import SCHEMAS


def create_labelled_keys_df(spark, num_rows: int, num_frauds: int):
    return spark.range(num_rows).selectExpr(
        "id AS txn_id", f"int(id < {num_frauds}) AS is_fraud"
    )


@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_holdout_size_rounds_up_and_preserves_class_ratio(non_frauds, frauds):
    counts = ClassCounts(non_frauds, frauds)
    holdout = counts.holdout(0.2)
    assert holdout.total == -(-counts.total // 5)
    assert min(*holdout, *counts.without(holdout)) >= 0
    assert (
        2 * abs(holdout.frauds * counts.total - holdout.total * frauds) <= counts.total
    )


def test_split_produces_exact_sizes_without_shuffle(spark):
    split_df = stratified_split(create_labelled_keys_df(spark, 284_807, 492))
    assert "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()
    split_stats = (
        split_df.groupBy("split_name")
        .agg(count("*"), F.sum("is_fraud"), avg("txn_id"))
        .collect()
    )
    assert {row[0]: row[1:3] for row in split_stats} == {
        "test": (56_962, 98),
        "valid": (45_569, 79),
        "train": (182_276, 315),
    }
    assert [row[3] for row in split_stats] == pytest.approx(
        [284_807 / 2] * 3, rel=0.015
    )


@pytest.mark.parametrize(
    ("rows", "frauds", "sizes"),
    [(0, 0, {}), (1, 1, {"test": 1}), (3, 0, {"test": 1, "valid": 1, "train": 1})],
)
def test_split_handles_tiny_and_single_class_tables(spark, rows, frauds, sizes):
    assert (
        dict(
            stratified_split(create_labelled_keys_df(spark, rows, frauds))
            .groupBy("split_name")
            .count()
            .collect()
        )
        == sizes
    )


def test_split_assignment_depends_only_on_seed(spark, monkeypatch):
    df = create_labelled_keys_df(spark, 20_000, 700)
    baseline = collect_sorted_by_key(stratified_split(df), "split_name")
    assert (
        baseline != collect_sorted_by_key(stratified_split(df, seed=1), "split_name")
    ).mean() > 0.4
    # Short prefixes force the multiple refinement passes that a very large table would require.
    monkeypatch.setattr(splitting, "_FURTHER_PREFIX_BITS", 3)
    assert (
        baseline
        == collect_sorted_by_key(stratified_split(df.repartition(7)), "split_name")
    ).all()


def test_scaler_fits_on_train_split_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    splits = split_and_scale(
        create_local_df(
            spark, generate_transaction_rows(200), SCHEMAS["card_transactions"]
        )
    )
    train_features = collect_sorted_by_key(splits.part("train"), "features")[
        :, [0, 29, 30, 31]
    ]
    np.testing.assert_allclose(
        [train_features.mean(axis=0), train_features.std(axis=0)],
        [[0] * 4, [1] * 4],
        atol=1e-12,
    )
    np.testing.assert_array_equal(
        collect_sorted_by_key(splits.rows, "features")[:, 1:29],
        [row[3:31] for row in generate_transaction_rows(200)],
    )
    with pytest.raises(FileNotFoundError, match="scaler"):
        Scaler.load(spark, tmp_path)
    splits.scaler.save(spark, tmp_path)
    assert Scaler.load(spark, tmp_path) == splits.scaler


def test_scale_is_population_stddev_or_one_for_constant_columns(spark):
    scaler = Scaler.fit(
        spark.range(0, 3, 1, 3).selectExpr("double(id) AS time_s", "0.1D AS amount")
    )
    assert (scaler.centers[0], scaler.spreads[0], scaler.spreads[29]) == (
        1,
        pytest.approx(0.816497),
        1,
    )
