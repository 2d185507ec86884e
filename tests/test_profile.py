"""Tests for data profiling statistics on hand-computed examples and ill-conditioned input."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.samples import NAN
from txnrisk.operators import profile
from txnrisk.operators.correlation import correlation_matrix
from txnrisk.session import create_local_df


def test_skewness_is_bias_corrected(spark):
    df = create_local_df(
        spark,
        [(x, 0.1, x if x < 3 else None) for x in (1.0, 2.0, 3.0, 10.0, 50.0)],
        "a double, b double, c double",
    )
    actual = profile.skewness_profile(df, ["a", "b", "c"]).orderBy("feature").collect()
    assert [row[1:] for row in actual] == [
        (5, pytest.approx(2.085556), 1, 2),
        (5, 0, 2, 1),
        (2, None, None, None),
    ]


def test_histogram_includes_max_in_last_bin_and_expands_zero_width_range(spark):
    df = create_local_df(
        spark, [(0, float(x)) for x in range(5)] + [(1, 3.0)], "group int, value double"
    )
    actual = (
        profile.histograms(df, ["group"], bins=2).orderBy("group", "bin_no").collect()
    )
    assert [row[2:] for row in actual] == [
        (0, 2, 2, 0.2),
        (0, 2, 3, 0.3),
        (2.5, 0.5, 0, 0),
        (2.5, 0.5, 1, 2),
    ]


def test_duplicate_count_normalizes_missing_values_and_signed_zeros(spark):
    df = create_local_df(
        spark, [(None, 0.0), (NAN, -0.0), (NAN, 0.0), (1.0, 0.0)], "a double, b double"
    )
    assert tuple(profile.duplicate_count(df, ["a", "b"]).first()) == (4, 2, 2, 50)


def test_empty_input_produces_all_report_rows(spark):
    df = create_local_df(spark, [], "a double, b double, is_fraud int")
    assert tuple(profile.duplicate_count(df, ["a"]).first()) == (0, 0, 0, None)
    assert [
        row.missing_percentage for row in profile.column_overview(df).collect()
    ] == [None] * 3
    assert [row[1:3] for row in profile.describe_columns(df, ["a", "b"]).collect()] == [
        (0, None)
    ] * 2
    assert [
        row.gap_rank for row in profile.class_mean_differences(df, ["a", "b"]).collect()
    ] == [1, 2]
    assert [row[2:4] for row in correlation_matrix(df, ["a", "b"]).collect()] == [
        (0, None)
    ] * 4


def test_correlations_drop_missing_values_pairwise_and_are_stable_under_large_offset(
    spark,
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "c"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_beside_a"] = np.where(pdf.a.isna(), rng.normal(size=3000), 0.1)
    expected = pdf.corr()
    expected.loc["a", "flat_beside_a"] = expected.loc["flat_beside_a", "a"] = NAN
    actual = correlation_matrix(
        spark.createDataFrame(pdf.assign(b=pdf.b + 1e8)), list(pdf)
    ).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b")
    np.testing.assert_allclose(matrix["correlation"], expected, atol=1e-8)
    np.testing.assert_array_equal(
        matrix["pair_count"], pdf.notna().T.astype(int) @ pdf.notna()
    )
