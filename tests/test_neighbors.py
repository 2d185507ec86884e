"""Tests for the k-NN join and the models built on it, checked against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import (
    collect_sorted_by_key,
    brute_force_neighbors,
    capture_stages,
    generate_classification_data,
    create_features_df,
)
from txnrisk.models.neighbors import LocalOutlierFactor, NearestNeighbors
from txnrisk.models.training import TrainingSet
from txnrisk.operators import cells
from txnrisk.operators import neighbors as neighbor_join
from txnrisk.operators.neighbors import (
    APPROXIMATE_RADIUS_FACTOR,
    NeighborIndex,
    knn_self_join,
)
from txnrisk.operators.splitting import split_and_scale
from txnrisk.sources.tables import read_table


def as_matrices(pairs_df, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    table = pairs_df.toArrow().sort_by(
        [("txn_id", "ascending"), ("neighbor_no", "ascending")]
    )
    return tuple(
        table[name].to_numpy().reshape(num_rows, -1)
        for name in ("neighbor_txn_id", "distance")
    )


def edge_case_points() -> np.ndarray:
    """Return points with duplicates (a third of the rows), grid ties, a distant tight cluster and one huge value."""
    rng = np.random.default_rng(0)
    parts = [
        np.full((500, 4), 0.5),
        rng.integers(0, 4, (400, 4)),
        rng.standard_cauchy((500, 4)),
        1e6 + rng.normal(size=(99, 4)) * 1e-4,
        np.full((1, 4), 2.0**100) * [1, 0, 0, 0],
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    ("cell_rows", "shard_rows", "fan_out"),
    [(None, 4096, 64), (140, 60, 64), (130, 4096, 3)],
)
def test_knn_join_is_exact_regardless_of_partitioning(
    spark, monkeypatch, cell_rows, shard_rows, fan_out
):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    points = edge_case_points()
    df = create_features_df(spark, points)
    neighbors, distances = as_matrices(
        NeighborIndex(df, 5, cell_rows, shard_rows).search(df), len(points)
    )
    expected_neighbors, expected_distances = brute_force_neighbors(
        points, points, 5, skip_self=True
    )
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-12)
    np.testing.assert_array_equal(neighbors, expected_neighbors)


def test_self_join_returns_all_other_rows_when_k_exceeds_row_count(spark):
    df = create_features_df(spark, [0.0, 3.0])
    assert sorted(map(tuple, knn_self_join(df, 5).collect())) == [
        (0, 1, 1, 3),
        (1, 1, 0, 3),
    ]
    assert knn_self_join(df.limit(1), 5).isEmpty()
    assert knn_self_join(df.limit(0), 5).isEmpty()


def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir):
    points = collect_sorted_by_key(
        split_and_scale(read_table(spark, data_dir, "card_transactions")).part("train"),
        "features",
    )
    df = create_features_df(spark, points)
    pairs_df = NeighborIndex(df, 7, cell_rows=150).search(
        df, reach=APPROXIMATE_RADIUS_FACTOR
    )
    neighbors, distances = as_matrices(pairs_df, len(points))
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[neighbors] - points[:, None], axis=2)
    )
    assert (
        distances
        <= brute_force_neighbors(points, points, 7, skip_self=True)[1][:, -1:] + 1e-12
    ).mean() >= 0.9


def test_votes_use_inverse_distance_weights_and_exact_matches_take_precedence(spark):
    train = TrainingSet(
        create_features_df(spark, [0.0, 0.0, 1.0, 4.0, 50.0], [0, 1, 1, 0, 1])
    )
    votes_df = (
        NearestNeighbors(3).fit(train).votes(create_features_df(spark, [0.0, 3.0]))
    )
    assert sorted(map(tuple, votes_df.collect())) == [
        (0, 0.5, 0, 0),
        (1, pytest.approx(0.5 / (1 + 0.5 + 1 / 3)), 3, 1),
    ]
    with pytest.raises(ValueError, match="empty"):
        NearestNeighbors().fit(TrainingSet(train.rows.limit(0)))


def test_local_outlier_factor_matches_reference(spark):
    points, labels = generate_classification_data(300)
    points[:12] = points[0]
    inliers = points[labels == 0]
    queries = points[::3]
    train_neighbors, train_distances = brute_force_neighbors(
        inliers, inliers, 8, skip_self=True
    )

    def reachability_density(
        neighbors: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return 1 / (
            1e-10 + np.maximum(distances, train_distances[neighbors, -1]).mean(axis=1)
        )

    neighbors, distances = brute_force_neighbors(queries, inliers, 8, skip_self=False)
    expected = reachability_density(train_neighbors, train_distances)[neighbors].mean(
        axis=1
    ) / reachability_density(neighbors, distances)
    model = LocalOutlierFactor(8).fit(
        TrainingSet(create_features_df(spark, points, labels))
    )
    np.testing.assert_allclose(
        collect_sorted_by_key(
            model.transform(create_features_df(spark, queries)), "output"
        ),
        expected,
        rtol=1e-10,
    )
    with pytest.raises(ValueError, match="two legitimate"):
        LocalOutlierFactor().fit(
            TrainingSet(create_features_df(spark, [0.0, 1.0], [0, 1]))
        )


def test_search_prunes_most_pairs(spark):
    points = np.random.default_rng(3).normal(size=(16_000, 6))
    df = create_features_df(spark, points)
    index = NeighborIndex(df, 3, cell_rows=2000)
    neighbors, _ = as_matrices(index.search(df), len(points))
    np.testing.assert_array_equal(
        neighbors[:300],
        brute_force_neighbors(points[:300], points, 3, skip_self=True)[0],
    )
    assert index.compared_pairs.value < 0.35 * len(points) ** 2


def measure_shuffle_bytes(spark, action) -> tuple[int, object]:
    stages, result = capture_stages(spark, action)
    return sum(stage.shuffleWriteBytes() for stage in stages), result


@pytest.mark.parametrize("min_shuffled_queries", [1, 10**9])
def test_shuffled_and_packed_queries_return_exact_neighbors(
    spark, monkeypatch, min_shuffled_queries
):
    monkeypatch.setattr(neighbor_join, "MAX_BLOCK_ROWS", 150)
    monkeypatch.setattr(neighbor_join, "MIN_SHUFFLED_QUERIES", min_shuffled_queries)
    points = edge_case_points()
    df = create_features_df(spark, points)
    neighbors, distances = as_matrices(
        NeighborIndex(df, 5, 140, 60).search(df), len(points)
    )
    expected_neighbors, expected_distances = brute_force_neighbors(
        points, points, 5, skip_self=True
    )
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-12)
    np.testing.assert_array_equal(neighbors, expected_neighbors)


def test_queries_are_not_shuffled_once_per_visited_cell(spark):
    points = np.random.default_rng(4).normal(size=(9000, 32))
    df = create_features_df(spark, points)
    shuffle_bytes, actual = measure_shuffle_bytes(
        spark, lambda: as_matrices(NeighborIndex(df, 3, 300).search(df), len(points))
    )
    np.testing.assert_array_equal(
        actual[0][:200],
        brute_force_neighbors(points[:200], points, 3, skip_self=True)[0],
    )
    assert shuffle_bytes < 5 * points.nbytes


def test_neighbor_column_join_does_not_broadcast_pairs(spark):
    pairs_df = spark.range(150_000).selectExpr(
        "id AS txn_id", "if(id < 100000, 7, id % 500) AS neighbor_txn_id"
    )
    neighbors_df = spark.range(500).selectExpr("id AS txn_id", "2 * id AS radius")
    joined_df = neighbor_join.with_neighbor_columns(pairs_df, neighbors_df)
    actual = joined_df.toPandas()
    assert (
        sorted(actual.txn_id) == list(range(150_000))
        and (actual.radius == 2 * actual.neighbor_txn_id).all()
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line and "salt#" in line
    ]


def test_large_approximate_search_prunes_distant_subcells_and_preserves_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbor_join, "MIN_ROWS_TO_SKIP_PATCHES", 1)
    points = np.random.default_rng(5).normal(size=(16_000, 32)) * 0.85 ** np.arange(32)
    df = create_features_df(spark, points)
    index = NeighborIndex(df, 7, cell_rows=5000)
    neighbors, distances = as_matrices(
        index.search(df, reach=APPROXIMATE_RADIUS_FACTOR), len(points)
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[neighbors] - points[:, None], axis=2)
    )
    assert np.diff(np.sort(neighbors)).all()
    _, exact_distances = brute_force_neighbors(points[:300], points, 7, skip_self=True)
    assert (distances[:300] <= exact_distances[:, -1:] + 1e-12).mean() >= 0.9
    # With three cells, a full scan of just each query's own cell would compare a third of all pairs.
    assert index.compared_pairs.value < len(points) ** 2 / 3
    repartitioned_neighbors, _ = as_matrices(
        index.search(df.repartition(3), reach=APPROXIMATE_RADIUS_FACTOR), len(points)
    )
    np.testing.assert_array_equal(repartitioned_neighbors, neighbors)


def test_search_avoids_full_cell_scan_for_points_clustered_on_segments(spark):
    rng = np.random.default_rng(6)
    origins, directions, segment_ids = *rng.normal(size=(2, 40, 32)), rng.integers(
        0, 40, 8000
    )
    points = origins[segment_ids] + rng.random((8000, 1)) * directions[segment_ids]
    df = create_features_df(spark, points)
    index = NeighborIndex(df, 1, cell_rows=len(points))
    neighbors, _ = as_matrices(index.search(df), len(points))
    np.testing.assert_array_equal(
        neighbors[:1000],
        brute_force_neighbors(points[:1000], points, 1, skip_self=True)[0],
    )
    assert index.compared_pairs.value < 0.15 * len(points) ** 2
