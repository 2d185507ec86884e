"""Tests that one-class SVM scoring avoids unnecessary allocation and materialization."""

from __future__ import annotations

import numpy as np

from tests.samples import collect_sorted_by_key, create_features_df
from tests.test_task_memory import POINTS, measure_peak_memory
from txnrisk.models.anomaly import OneClassSvmModel
from txnrisk.operators import scoring
from txnrisk.session import materialize

BOUNDARY = OneClassSvmModel(POINTS[:128], np.full(128, 1 / 128), 1 / 32, 0.05)


def test_predict_does_not_allocate_full_kernel_matrix():
    points = np.tile(POINTS[:1001], (10, 1))
    assert measure_peak_memory(lambda: BOUNDARY.predict(points)) < points.nbytes
    outputs = BOUNDARY.predict(points).reshape(10, -1)
    kernel = np.exp(-((POINTS[:1001, None] - BOUNDARY.landmarks) ** 2).sum(axis=2) / 32)
    np.testing.assert_allclose(outputs[0], 0.05 - kernel.mean(axis=1), atol=1e-14)
    assert (outputs == outputs[0]).all()


def test_outputs_are_materialized_for_scaling_without_features(spark, monkeypatch):
    materialized_columns = []
    features_df = create_features_df(spark, POINTS[:300])
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    scores = collect_sorted_by_key(
        scoring.with_fraud_score(features_df, BOUNDARY, keep_features=False), "score"
    )
    assert materialized_columns == [["txn_id", "is_fraud", "output"]]
    np.testing.assert_array_equal(
        scores,
        collect_sorted_by_key(scoring.with_fraud_score(features_df, BOUNDARY), "score"),
    )
