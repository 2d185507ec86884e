"""Linear classifiers. Scoring uses a native SQL expression, with no Python UDF."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from txnrisk.columns import FEATURES_COLUMN
from txnrisk.functions.numbers import DEFAULT_SEED, logistic, sql_double
from txnrisk.models.base import OUTPUT, ArrayModel, Learner
from txnrisk.models.optimize import ObjectiveEvaluation, minimize
from txnrisk.models.passes import Block, DistributedBlocks, add
from txnrisk.models.training import TrainingSet, iter_batches
from txnrisk.vectors import sigmoid


@dataclass(frozen=True)
class LinearModel(ArrayModel):
    """Stores one coefficient per feature, then the intercept. ``objective`` is the final training objective value."""

    coefficients: np.ndarray
    is_logistic: bool
    objective: float | None = None

    @property
    def output_kind(self) -> str:
        return "probability" if self.is_logistic else "margin"

    def margin(self) -> Column:
        """Return the intercept plus the dot product of the coefficients and features."""
        *slopes, intercept = map(sql_double, self.coefficients)
        return expr(
            " + ".join(
                [
                    intercept,
                    *(
                        f"{slope} * {FEATURES_COLUMN}[{i}]"
                        for i, slope in enumerate(slopes)
                    ),
                ]
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            OUTPUT, logistic(self.margin()) if self.is_logistic else self.margin()
        )


def _loss_and_derivatives(
    loss_name: str, signed_margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Return the loss and its first two derivatives with respect to the signed margin (positive when correct)."""
    if loss_name == "log":
        error_prob = sigmoid(-signed_margin)
        return (
            np.logaddexp(0.0, -signed_margin),
            -error_prob,
            error_prob * (1 - error_prob),
        )
    if loss_name == "squared":
        return (1 - signed_margin) ** 2, 2 * (signed_margin - 1), 2.0
    if loss_name == "squared_hinge":
        hinge = np.maximum(1 - signed_margin, 0.0)
        return hinge**2, -2 * hinge, 2.0 * (hinge > 0)
    raise ValueError(f"Unknown loss {loss_name!r}")


def _signed_rows(block: Block) -> np.ndarray:
    """Return the features with an intercept column appended, negated for non-fraud rows."""
    rows = np.hstack([block.features, np.ones((len(block.labels), 1))])
    rows *= 2.0 * block.labels[:, None] - 1
    return rows


def _iter_minibatches(
    block: Block, batch_size: int, *seeds: int
) -> Iterator[np.ndarray]:
    indices = np.random.default_rng([*seeds, block.number]).permutation(
        len(block.labels)
    )
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _evaluate_objective(
    loss: str,
    weights: np.ndarray,
    penalty: np.ndarray,
    blocks: DistributedBlocks,
    point: np.ndarray,
) -> ObjectiveEvaluation:
    """Evaluate the total weighted loss plus the L2 penalty at ``point``, with its derivatives, in one pass."""

    def evaluate_batch(block: Block) -> tuple:
        rows = _signed_rows(block)
        sample_weights = weights.take(block.labels)
        losses, slope, curvature = _loss_and_derivatives(loss, rows @ point)
        return (
            sample_weights @ losses,
            (sample_weights * slope) @ rows,
            (rows.T * (sample_weights * curvature)) @ rows,
        )

    totals = blocks.sum(
        lambda block: reduce(add, map(evaluate_batch, iter_batches(block)))
    )
    return ObjectiveEvaluation(*totals).penalized(point, penalty)


@dataclass(frozen=True)
class PenalizedLinear(Learner):
    """Minimises the summed weighted ``loss`` plus ``l2`` / 2 times the squared coefficients, by Newton's method.

    The loss is ``log`` for logistic regression, ``squared`` for a ridge classifier, or ``squared_hinge``
    for a support vector classifier.
    """

    loss: str = "log"
    l2: float = 1.0
    penalize_intercept: bool = False
    balanced: bool = True
    max_iter: int = 2000
    tolerance: float = 1e-10

    def fit(self, train: TrainingSet) -> LinearModel:
        return train.run(
            partial(
                self._solve, train.class_weights(self.balanced), train.feature_count
            )
        )

    def _solve(
        self, weights: np.ndarray, feature_count: int, blocks: DistributedBlocks
    ) -> LinearModel:
        penalty = self.l2 * np.append(np.ones(feature_count), self.penalize_intercept)
        evaluate = partial(_evaluate_objective, self.loss, weights, penalty, blocks)
        coefficients, objective = minimize(
            evaluate, np.zeros(len(penalty)), self.tolerance, self.max_iter
        )
        return LinearModel(coefficients, self.loss == "log", objective)


@dataclass(frozen=True)
class StochasticLogistic(Learner):
    """Minimises the mean class-balanced log loss plus ``l2`` / 2 times the squared coefficients, by mini-batch SGD.

    Each epoch runs local SGD on every block and averages the updates. The steps are variance-reduced
    (SVRG; Johnson and Zhang, 2013) and preconditioned with the inverse Hessian, so few epochs are needed.
    """

    l2: float = 1e-4
    batch_size: int = 128
    max_epochs: int = 1000
    tolerance: float = 1e-3
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> LinearModel:
        return train.run(
            partial(
                self._solve,
                train.class_weights(True),
                train.counts.total,
                train.feature_count,
            )
        )

    def _solve(
        self,
        weights: np.ndarray,
        row_count: int,
        feature_count: int,
        blocks: DistributedBlocks,
    ) -> LinearModel:
        penalty = self.l2 * np.append(np.ones(feature_count), 0.0)
        epoch_counter = itertools.count()

        def run_epoch(
            snapshot: np.ndarray, snapshot_eval: ObjectiveEvaluation
        ) -> np.ndarray:
            epoch = next(epoch_counter)
            preconditioner = snapshot_eval.inverse_hessian()

            def run_local_sgd(block: Block) -> np.ndarray:
                sample_weights = weights.take(block.labels)
                delta = np.zeros(len(snapshot))
                snapshot_errors = np.concatenate(
                    [
                        sigmoid(-(_signed_rows(chunk) @ snapshot))
                        for chunk in iter_batches(block)
                    ]
                )
                for batch in _iter_minibatches(
                    block, self.batch_size, self.seed, epoch
                ):
                    rows = _signed_rows(
                        Block(block.number, *(values[batch] for values in block[1:]))
                    )
                    correction = sample_weights[batch] * (
                        snapshot_errors[batch] - sigmoid(-rows @ (snapshot + delta))
                    )
                    gradient = (
                        snapshot_eval.gradient
                        + penalty * delta
                        + correction @ rows / len(batch)
                    )
                    delta -= (
                        2 * len(batch) / len(sample_weights) * preconditioner @ gradient
                    )
                return delta * len(sample_weights)

            return blocks.sum(run_local_sgd) / row_count

        evaluate = partial(
            _evaluate_objective, "log", weights / row_count, penalty, blocks
        )
        coefficients, objective = minimize(
            evaluate, np.zeros(len(penalty)), self.tolerance, self.max_epochs, run_epoch
        )
        return LinearModel(coefficients, True, objective)


@dataclass(frozen=True)
class OnlineLinearClassifier(Learner):
    """A class-balanced ``perceptron``, or a ``passive_aggressive`` classifier (Crammer et al., 2006).

    The update rule runs on each block's mini-batches, and the iterates are averaged after each pass
    (McDonald, Hall and Mann, 2010). Training stops early when the weighted error rate has not improved by
    ``tolerance`` for ``patience`` passes; the best coefficients seen are kept.
    """

    rule: str = "perceptron"
    max_step: float = 1.0
    batch_size: int = 128
    max_passes: int = 2000
    tolerance: float = 1e-3
    patience: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rule not in ("perceptron", "passive_aggressive"):
            raise ValueError(f"Unknown rule {self.rule!r}")

    def fit(self, train: TrainingSet) -> LinearModel:
        return train.run(
            partial(
                self._solve,
                train.class_weights(True),
                train.counts.total,
                train.feature_count,
            )
        )

    def _step_sizes(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        signed_margin = rows @ point
        if self.rule == "perceptron":
            return signed_margin <= 0
        return ((1 - signed_margin) / np.einsum("ij,ij->i", rows, rows)).clip(
            0.0, self.max_step
        )

    def _local_pass(
        self, weights: np.ndarray, initial_point: np.ndarray, number: int, block: Block
    ) -> tuple:
        rows = _signed_rows(block)
        sample_weights = weights.take(block.labels)
        point = initial_point.copy()
        iterate_sum = np.zeros(len(initial_point))
        for batch in _iter_minibatches(block, self.batch_size, self.seed, number):
            point += (
                (sample_weights[batch] * self._step_sizes(rows[batch], point))
                @ rows[batch]
                / self.batch_size
            )
            iterate_sum += point * len(batch)
        return sample_weights @ (rows @ initial_point <= 0), iterate_sum

    def _solve(
        self,
        weights: np.ndarray,
        row_count: int,
        feature_count: int,
        blocks: DistributedBlocks,
    ) -> LinearModel:
        best_point = point = np.zeros(feature_count + 1)
        min_errors, stalled_passes = np.inf, 0
        for pass_number in range(self.max_passes):
            weighted_errors, iterate_sum = blocks.sum(
                partial(self._local_pass, weights, point, pass_number)
            )
            stalled_passes = (
                0
                if weighted_errors < min_errors - self.tolerance * row_count
                else stalled_passes + 1
            )
            if weighted_errors < min_errors:
                best_point, min_errors = point, weighted_errors
            if stalled_passes == self.patience:
                break
            point = iterate_sum / row_count
        return LinearModel(best_point, False)
