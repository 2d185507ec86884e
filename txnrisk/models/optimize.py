"""Minimise a smooth convex objective whose value and derivatives are computed in passes over the data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_HALVINGS = 40


class ObjectiveEvaluation(NamedTuple):
    """An objective's value, gradient and Hessian at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def penalized(self, point: np.ndarray, penalty: np.ndarray) -> ObjectiveEvaluation:
        """Return this evaluation with the L2 penalty ``sum(penalty * point ** 2) / 2`` added."""
        l2_gradient = penalty * point
        return ObjectiveEvaluation(
            float(self.value + l2_gradient @ point / 2),
            self.gradient + l2_gradient,
            self.hessian + np.diag(penalty),
        )

    def inverse_hessian(self) -> np.ndarray:
        """Return the inverse Hessian, with minimal diagonal damping to avoid singularity."""
        return np.linalg.inv(
            self.hessian + np.diag(1e-15 * self.hessian.diagonal() + 1e-30)
        )


def minimize(
    evaluate: Callable[[np.ndarray], ObjectiveEvaluation],
    initial_point: np.ndarray,
    tolerance: float,
    max_steps: int,
    propose_step: Callable[[np.ndarray, ObjectiveEvaluation], np.ndarray] | None = None,
) -> tuple[np.ndarray, float]:
    """Take Newton or ``propose_step`` steps with a backtracking line search. Return the final point and its value.

    Stops once the relative decrease predicted for a Newton step is within ``tolerance``. With few features,
    this takes about ten passes where gradient descent would take hundreds.
    """
    point = initial_point
    current_eval = evaluate(initial_point)
    for _ in range(max_steps):
        newton_step = -current_eval.inverse_hessian() @ current_eval.gradient
        if -newton_step @ current_eval.gradient / 2 <= tolerance * abs(
            current_eval.value
        ):
            break
        step = (
            newton_step if propose_step is None else propose_step(point, current_eval)
        )
        if step @ current_eval.gradient >= 0:
            step = newton_step
        for _ in range(MAX_HALVINGS):
            candidate_eval = evaluate(point + step)
            if candidate_eval.value < current_eval.value:
                break
            step = step / 2
        else:
            break
        point, current_eval = point + step, candidate_eval
    return point, current_eval.value
