"""Tests for AUC metrics and threshold selection against their definitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.samples import reference_auc_metrics
from txnrisk.functions.metrics import Costs
from txnrisk.operators import evaluation
from txnrisk.vectors import sigmoid


def create_scores_df(spark, *groups: tuple):
    labels, scores = (np.concatenate(parts) for parts in zip(*groups))
    group_ids = np.repeat(np.arange(len(groups)), [len(group[0]) for group in groups])
    return spark.createDataFrame(
        pa.table(
            {"group": group_ids, "is_fraud": labels.astype(np.int32), "score": scores}
        )
    )


@pytest.fixture(scope="module")
def hard_groups() -> list[tuple]:
    """Return (labels, scores) groups: continuous, tied, saturated near 0 and 1, in same-class runs, or highly imbalanced."""
    rng = np.random.default_rng(0)
    labels = rng.random(20_000) < 0.3
    margins = rng.normal(size=20_000) + 1.5 * labels
    distributions = (
        sigmoid(margins),
        sigmoid(margins).round(1),
        sigmoid(40 * margins),
        1 - 1e-12 * sigmoid(margins),
    )
    class_runs = (np.arange(20_000) % 50 < 10, np.arange(20_000) / 20_000)
    return [
        *((labels, scores) for scores in distributions),
        class_runs,
        (np.arange(20_000) < 3, sigmoid(margins)),
    ]


@pytest.mark.parametrize(
    ("operator", "errors"),
    [
        (evaluation.ranking_areas, (1e-12, 1e-12)),
        (evaluation.approximate_ranking_areas, (0.001, 0.01)),
    ],
)
def test_auc_metrics_match_reference_within_tolerance(
    spark, hard_groups, operator, errors
):
    actual = sorted(
        operator(create_scores_df(spark, *hard_groups), ["group"]).collect()
    )
    for row, (labels, scores) in zip(actual, hard_groups, strict=True):
        assert (row.row_count, row.fraud_count) == (len(labels), labels.sum())
        assert (
            np.abs(
                np.subtract(
                    (row.roc_auc, row.pr_auc), reference_auc_metrics(labels, scores)
                )
            )
            <= errors
        ).all()


@pytest.mark.parametrize(
    "operator", [evaluation.ranking_areas, evaluation.approximate_ranking_areas]
)
def test_auc_metrics_for_small_and_single_class_groups(spark, operator):
    scores_df = create_scores_df(
        spark,
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        ([0, 0], [0.1, 0.2]),
        ([1, 1], [0.0, -0.0]),
    )
    actual = [row[3:] for row in sorted(operator(scores_df, ["group"]).collect())]
    assert actual == [(0.75, pytest.approx(0.833333)), (None, None), (None, 1)]


def test_all_zero_scores_select_lowest_thresholds(spark):
    scorecard = evaluation.build_scorecards(
        create_scores_df(spark, (np.arange(45_569) < 79, np.zeros(45_569))), ["group"]
    ).first()
    assert (
        scorecard.default_threshold,
        scorecard.best_f1_threshold,
        scorecard.best_cost_threshold,
    ) == (0.5, 0.01, 0.01)
    assert (scorecard.default_roc_auc, scorecard.minimum_business_cost) == (
        0.5,
        395_000,
    )
    assert scorecard.default_pr_auc == pytest.approx(79 / 45_569)


def test_min_cost_threshold_depends_on_misclassification_costs(spark):
    scores_df = create_scores_df(spark, ([1, 0, 0, 1], [0.205, 0.305, 0.405, 0.9]))

    def find_min_cost_threshold(costs: Costs) -> tuple:
        row = evaluation.min_cost_thresholds(
            evaluation.threshold_sweep(scores_df, ["group"], costs), ["group"]
        ).first()
        return round(row.threshold, 2), row.business_cost

    assert find_min_cost_threshold(Costs()) == (0.01, 200)
    assert find_min_cost_threshold(Costs(false_negative=1, false_positive=1)) == (
        0.41,
        1,
    )
