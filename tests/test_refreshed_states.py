"""On large datasets, cached log-odds are refreshed between checkpoints."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import RDD

from tests.samples import generate_classification_data, create_features_df
from txnrisk.models import passes
from txnrisk.models.boosting import Boosting
from txnrisk.models.training import TrainingSet


def test_state_refresh_limits_pending_trees_without_extra_checkpoints(
    spark, monkeypatch
):
    (points, labels), learner = generate_classification_data(1500), Boosting(
        7, max_depth=3, subsample=0.8
    )
    pending_tree_counts = []
    checkpoints = []
    original_sum_all = passes.DistributedBlocks._sum_all

    def simulate_large_input_with_eviction(
        blocks: passes.DistributedBlocks, aggregators: list[Callable]
    ) -> object:
        blocks._row_count = 10**8
        pending_tree_counts.append(len(aggregators[0].measure.keywords["trees"]))
        if blocks._states is not None:
            blocks._states.unpersist(True)
        return original_sum_all(blocks, aggregators)

    with TrainingSet(create_features_df(spark, points, labels)) as train:
        expected = learner.fit(train).predict(points)
    with TrainingSet(create_features_df(spark, points, labels)) as train:
        train.run(lambda blocks: blocks)
        monkeypatch.setattr(
            passes.DistributedBlocks, "_sum_all", simulate_large_input_with_eviction
        )
        monkeypatch.setattr(RDD, "checkpoint", lambda rdd: checkpoints.append(rdd))
        np.testing.assert_array_equal(learner.fit(train).predict(points), expected)
    assert len(pending_tree_counts) == 21 and pending_tree_counts[-1] == 1
    assert len(checkpoints) == 1
