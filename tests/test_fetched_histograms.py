"""Tests that the result size a boosting pass collects to the driver does not scale with the task count."""

from __future__ import annotations

import numpy as np

from tests.samples import (
    capture_stages,
    generate_classification_data,
    create_features_df,
)
from txnrisk.models import passes
from txnrisk.models.boosting import Boosting
from txnrisk.models.training import TrainingSet


def test_wide_level_histograms_are_merged_before_collect_on_large_datasets(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "LIGHT_PASS_ROWS", 1000)
    (points, labels), learner = generate_classification_data(
        20_000, 32, fraud_share=0.4
    ), Boosting(2, num_leaves=63)
    with TrainingSet(create_features_df(spark, points, labels)) as train:
        Boosting(1, max_depth=1).fit(train)
        unmerged_stages, baseline_model = capture_stages(
            spark, lambda: learner.fit(train)
        )
        monkeypatch.setattr(passes, "MIN_ROWS_TO_MERGE_IN_TASKS", len(points))
        merged_stages, model = capture_stages(spark, lambda: learner.fit(train))
    np.testing.assert_array_equal(model.predict(points), baseline_model.predict(points))
    assert sum(stage.resultSize() for stage in merged_stages) < 0.6 * sum(
        stage.resultSize() for stage in unmerged_stages
    )
