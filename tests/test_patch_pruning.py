"""Exact search prunes most subcells of the cells it visits, but never one that contains a neighbor."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import brute_force_neighbors, create_features_df
from txnrisk.operators import cells
from txnrisk.operators.neighbors import NeighborIndex


def test_high_dimensional_exact_search_prunes_most_pairs(spark):
    points = np.random.default_rng(5).normal(size=(30_000, 32)) * 0.7 ** np.arange(32)
    df = create_features_df(spark, points)
    index = NeighborIndex(df, 7, cell_rows=10_000)
    actual = (
        index.search(df)
        .where("txn_id < 200")
        .toPandas()
        .sort_values(["txn_id", "neighbor_no"])
    )
    np.testing.assert_array_equal(
        actual.neighbor_txn_id,
        brute_force_neighbors(points[:200], points, 7, True)[0].ravel(),
    )
    assert index.compared_pairs.value < 0.16 * len(points) ** 2


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (1e-4, 1e6), (1e-170, 0), (1e140, 0)]
)
def test_subcell_with_point_exactly_at_distance_bound_is_not_pruned(scale, shift):
    rng = np.random.default_rng(0)
    points = shift + scale * np.sort(rng.normal(size=(400, 1)), axis=0)
    queries = shift + scale * rng.normal(size=(300, 1))
    offsets = list(range(0, 400, 10))
    min_distances = np.minimum.reduceat(np.sqrt((points - queries.T) ** 2), offsets)
    bounds = min_distances[
        rng.integers(0, len(offsets), len(queries)), np.arange(len(queries))
    ]
    is_candidate = cells.Subcells(points[offsets]).reached(
        points, offsets, queries, np.arange(len(queries)) // 3, bounds
    )
    assert is_candidate[min_distances <= bounds].all()


def test_duplicate_points_respect_max_query_group_size():
    assert (
        np.bincount(cells.assign_query_groups(np.ones((5000, 4)))).max()
        <= cells.MAX_QUERY_GROUP_SIZE
    )
