"""Tests that the top levels of a forest are traversed with vectorized column comparisons."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests.samples import generate_classification_data
from txnrisk.models import forests
from txnrisk.models.passes import Block, LocalBlocks
from txnrisk.operators.splitting import ClassCounts


@pytest.mark.parametrize(
    "settings", [{"sample": "all", "random_cuts": True}, {"min_samples_leaf": 900}]
)
def test_top_levels_skip_per_row_lookups_without_changing_predictions(
    monkeypatch, settings
):
    points, labels = generate_classification_data(20_000, 9)
    row_hashes = np.random.default_rng(0).integers(0, 1 << 64, len(labels), np.uint64)
    forest = forests.Forest(4, max_depth=8, **settings)
    lookup_depths = []
    original_descend = forests._ForestBlock._descend

    def fit_and_predict() -> np.ndarray:
        blocks = LocalBlocks(Block(0, row_hashes, labels.astype(np.uint8), points))
        return forests._grow_forest(
            forest, np.ones(2), ClassCounts(*np.bincount(labels)), 9, blocks
        ).predict(points)

    expected = fit_and_predict()
    block_cls = forests._ForestBlock
    original_init = forests._ForestBlock.__init__
    # Simulate distributed passes, where a block keeps no state from the previous pass.
    monkeypatch.setattr(
        block_cls,
        "__init__",
        lambda self, learner, block: original_init(
            self, learner, replace(block, last=None)
        ),
    )
    monkeypatch.setattr(
        block_cls,
        "_descend",
        lambda *args: lookup_depths.append(len(args[3])) or original_descend(*args),
    )
    np.testing.assert_array_equal(fit_and_predict(), expected)
    assert max(lookup_depths) <= 2
