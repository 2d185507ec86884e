"""Tests that values are binned without allocating a copy of the block in a wide dtype."""

from __future__ import annotations

import numpy as np

from tests.test_task_memory import POINTS, measure_peak_memory
from txnrisk.models.binning import MAX_BINS, Binning


def test_bin_indices_are_written_directly_to_byte_array():
    binning = Binning(np.sort(POINTS[: MAX_BINS - 1].T, axis=1))
    points = POINTS[:-7].copy()
    points[-1, :3] = np.nan, np.inf, -np.inf
    assert measure_peak_memory(lambda: binning.apply(points)) < points.nbytes / 3
    expected = [
        edges.searchsorted(values, side="right")
        for edges, values in zip(binning.edges, points.T, strict=True)
    ]
    np.testing.assert_array_equal(binning.apply(points), expected)
