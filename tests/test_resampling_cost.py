"""Oversampling and cleaning minimize how often feature vectors are shuffled and materialized."""

from __future__ import annotations

import numpy as np

from tests.samples import (
    brute_force_neighbors,
    generate_classification_data,
    create_features_df,
)
from txnrisk.operators import neighbors


def test_in_place_search_finds_exact_neighbors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_BLOCK_ROWS", 300)
    points, labels = generate_classification_data(1200, 4, fraud_share=0.3)
    points[:50] = points[50:100]
    df = create_features_df(spark, points, labels)
    pairs_df = neighbors.NeighborIndex(
        df, 2, 140, asking=df.is_fraud == 1
    ).search_in_place()
    actual = pairs_df.toPandas().sort_values(["txn_id", "neighbor_no"])
    expected = brute_force_neighbors(points, points, 2, skip_self=True)[0][labels == 1]
    np.testing.assert_array_equal(actual.txn_id, np.flatnonzero(labels).repeat(2))
    np.testing.assert_array_equal(actual.neighbor_txn_id, expected.ravel())
