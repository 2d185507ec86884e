"""Single-task training caches each row's leaf assignment while growing a deep tree."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import generate_classification_data
from txnrisk.models import boosting
from txnrisk.models.passes import Block, LocalBlocks
from txnrisk.models.trees import Tree, TreeEnsemble

POINTS, LABELS = generate_classification_data(6000, fraud_share=0.4)


def fitted(plan: boosting.Boosting) -> TreeEnsemble:
    row_hashes = np.random.default_rng(0).integers(0, 1 << 64, len(LABELS), np.uint64)
    blocks = LocalBlocks(Block(0, row_hashes, LABELS.astype(np.uint8), POINTS))
    return boosting._fit_boosted_trees(plan, np.ones(2), np.bincount(LABELS), blocks)


def test_deep_tree_is_fully_traversed_only_once(monkeypatch):
    traversals, original_leaves = [], Tree.leaves
    monkeypatch.setattr(
        Tree,
        "leaves",
        lambda tree, columns: traversals.append(tree) or original_leaves(tree, columns),
    )
    fitted(boosting.Boosting(4, max_depth=11))
    assert len(traversals) == 4


@pytest.mark.parametrize("num_leaves", [None, 40, 150])
def test_cached_leaf_assignments_do_not_change_predictions(monkeypatch, num_leaves):
    plan = boosting.Boosting(
        6, max_depth=10, num_leaves=num_leaves, subsample=0.7, colsample_bytree=0.7
    )
    expected = fitted(plan).predict(POINTS)
    original_measure = boosting._MarginState.measure

    def measure_and_clear_cache(
        margins: boosting._MarginState, *args: object, **kwargs: object
    ) -> np.ndarray:
        histograms = original_measure(margins, *args, **kwargs)
        vars(margins).update(margins.__getstate__())
        return histograms

    monkeypatch.setattr(boosting._MarginState, "measure", measure_and_clear_cache)
    np.testing.assert_array_equal(expected, fitted(plan).predict(POINTS))
