"""Tests that class means and covariances are accumulated without copying the block."""

from __future__ import annotations

import numpy as np

from tests.test_task_memory import BLOCK, LABELS, POINTS, measure_peak_memory
from txnrisk.models.gaussian import DiscriminantAnalysis
from txnrisk.models.passes import LocalBlocks
from txnrisk.operators.splitting import ClassCounts


def test_moments_are_accumulated_in_small_chunks():
    learner = DiscriminantAnalysis(pooled=False)
    counts = ClassCounts(*np.bincount(LABELS))
    assert (
        measure_peak_memory(lambda: learner._solve(counts, LocalBlocks(BLOCK)))
        < POINTS.nbytes / 4
    )
    model = learner._solve(counts, LocalBlocks(BLOCK))
    for label, (mean, whitening) in enumerate(
        zip(model.means, model.whitening, strict=True)
    ):
        whitened = (POINTS[LABELS == label] - mean) @ whitening
        np.testing.assert_allclose(whitened.mean(axis=0), 0, atol=1e-12)
        np.testing.assert_allclose(np.cov(whitened.T), np.eye(32), atol=1e-12)
