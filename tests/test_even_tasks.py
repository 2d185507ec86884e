"""Tests that the work of a training pass is balanced across cores."""

from __future__ import annotations

from tests.samples import generate_classification_data, create_features_df
from txnrisk.models import passes, training
from txnrisk.models.training import TrainingSet


def test_blocks_are_partitioned_evenly_across_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "BLOCK_ROWS", 32)
    monkeypatch.setattr(passes, "LIGHT_PASS_ROWS", 32)
    with TrainingSet(
        create_features_df(spark, *generate_classification_data(32 * 12 * num_cores))
    ) as train:
        block_ids = train.run(
            lambda blocks: blocks.derive(
                "numbers", lambda block: block.number, fuse=False, light=True
            )
        )
        assert block_ids._rdd.glom().map(len).collect() == [12] * num_cores
