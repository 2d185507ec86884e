"""Tests that blocks are cached deserialized so training passes can read them directly."""

from __future__ import annotations

from tests.samples import generate_classification_data, create_features_df
from txnrisk.models import passes
from txnrisk.models.boosting import Boosting
from txnrisk.models.training import TrainingSet


def test_blocks_and_states_are_cached_deserialized(spark, monkeypatch):
    monkeypatch.setattr(passes, "PASSES_PER_CHECKPOINT", 2)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_ids = set(get_persistent_rdds())
    with TrainingSet(
        create_features_df(spark, *generate_classification_data(500))
    ) as train:
        Boosting(2, max_depth=2).fit(train)
        storage_levels = [
            rdd.getStorageLevel()
            for rdd_id, rdd in get_persistent_rdds().items()
            if rdd_id not in existing_ids
        ]
    assert [(level.deserialized(), level.useDisk()) for level in storage_levels] == [
        (True, True)
    ] * 3
