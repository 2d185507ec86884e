"""Tests that an SGD epoch copies only one mini-batch of rows at a time."""

from __future__ import annotations

import numpy as np

from tests.test_task_memory import BLOCK, POINTS, measure_peak_memory
from txnrisk.models.linear import StochasticLogistic
from txnrisk.models.passes import LocalBlocks


def test_sgd_epoch_does_not_copy_block():
    learner = StochasticLogistic(max_epochs=1)
    assert (
        measure_peak_memory(
            lambda: learner._solve(np.ones(2), len(POINTS), 32, LocalBlocks(BLOCK))
        )
        < POINTS.nbytes / 4
    )
