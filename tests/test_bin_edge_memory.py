"""Tests that bin edges are computed without allocating a sorted copy of the block."""

from __future__ import annotations

import numpy as np

from tests.test_task_memory import BLOCK, LABELS, POINTS, measure_peak_memory
from txnrisk.models.binning import Binning
from txnrisk.models.passes import LocalBlocks


def test_quantiles_are_computed_one_feature_at_a_time():
    assert (
        measure_peak_memory(lambda: Binning.fit(LocalBlocks(BLOCK), 32))
        < POINTS.nbytes / 4
    )
    medians = [
        np.quantile(POINTS[LABELS == label], 0.5, axis=0, method="higher")
        for label in (0, 1)
    ]
    np.testing.assert_allclose(
        Binning.fit(LocalBlocks(BLOCK), 3).edges, np.sort(medians, axis=0).T, rtol=1e-6
    )
