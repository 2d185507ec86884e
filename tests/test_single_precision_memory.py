"""Converting a block to float32 allocates no intermediate copies."""

from __future__ import annotations

import numpy as np

from tests.test_task_memory import POINTS, measure_peak_memory
from txnrisk.models.binning import to_float32


def test_to_float32_clips_values_without_intermediate_copy():
    assert measure_peak_memory(lambda: to_float32(POINTS.T)) < 0.6 * POINTS.nbytes
    converted = to_float32(np.array([[0.1, 1e300], [-1e300, 2.0]]).T)
    np.testing.assert_array_equal(
        converted, np.array([[0.1, -1e38], [1e38, 2.0]], np.float32), strict=True
    )
    assert converted.flags.c_contiguous
