"""Classifiers that model each class as a Gaussian. They are fitted in closed form from class moments."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, posexplode, var_pop

from txnrisk.columns import FEATURES_COLUMN, LABEL_COLUMN
from txnrisk.functions.numbers import logistic
from txnrisk.models.base import OUTPUT, ArrayModel, Learner, apply_to_feature_batches
from txnrisk.models.passes import Block, DistributedBlocks
from txnrisk.models.training import TrainingSet, iter_batches
from txnrisk.operators.splitting import ClassCounts
from txnrisk.vectors import rowwise_product

SINGULAR_RATIO = 1e-13


@dataclass(frozen=True)
class GaussianModel(ArrayModel):
    """A Gaussian classifier with a mean vector and a ``whitening`` matrix per class.

    If a covariance matrix was singular, ``whitening`` is None and all outputs are null. ``offset`` holds
    the log-prior and log-determinant terms.
    """

    means: np.ndarray
    whitening: np.ndarray | None
    offset: float

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        non_fraud_sq_distance, fraud_sq_distance = (
            (rowwise_product(features - mean, whitening) ** 2).sum(axis=1)
            for mean, whitening in zip(self.means, self.whitening, strict=True)
        )
        return self.offset + (non_fraud_sq_distance - fraud_sq_distance) / 2

    def log_odds(self, spark: SparkSession) -> Column:
        """Return the log-odds of fraud: ln(prior * density) of the fraud class minus that of the non-fraud class."""
        if self.whitening is None:
            return lit(None).cast("double")
        return apply_to_feature_batches(spark, self._log_odds)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(OUTPUT, logistic(self.log_odds(df.sparkSession)))


def _build_model_with_priors(
    means: np.ndarray, whitening: np.ndarray, variances: np.ndarray, counts: ClassCounts
) -> GaussianModel:
    half_log_dets = np.log(variances).sum(axis=1) / 2
    offset = (
        math.log(counts.frauds / counts.non_frauds)
        + half_log_dets[0]
        - half_log_dets[1]
    )
    return GaussianModel(means, whitening, float(offset))


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest overall feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, train: TrainingSet) -> GaussianModel:
        train.require_both_classes()
        moments_df = (
            train.rows.select(
                LABEL_COLUMN, posexplode(FEATURES_COLUMN).alias("position", "value")
            )
            .groupBy(LABEL_COLUMN, "position")
            .agg(avg("value"), var_pop("value"))
        )
        *_, means, variances = np.array(sorted(moments_df.collect())).T.reshape(
            4, 2, -1
        )
        priors = np.array(train.counts) / train.counts.total
        overall_variances = priors @ (variances + (means - priors @ means) ** 2)
        variances = variances + self.smoothing * overall_variances.max()
        if not variances.all():
            return GaussianModel(means, None, 0.0)
        whitening = np.array(
            [np.diag(class_variances**-0.5) for class_variances in variances]
        )
        return _build_model_with_priors(means, whitening, variances, train.counts)


@dataclass(frozen=True)
class DiscriminantAnalysis(Learner):
    """Discriminant analysis with one ``pooled`` covariance matrix (LDA) or one per class (QDA)."""

    pooled: bool = True

    def fit(self, train: TrainingSet) -> GaussianModel:
        train.require_both_classes()
        return train.run(partial(self._solve, train.counts))

    def _solve(self, counts: ClassCounts, blocks: DistributedBlocks) -> GaussianModel:
        def split_by_class(block: Block) -> list[np.ndarray]:
            return [block.features[block.labels == label] for label in (0, 1)]

        def sum_over_batches(measure: Callable[[Block], np.ndarray]) -> np.ndarray:
            return blocks.sum(lambda block: sum(map(measure, iter_batches(block))))

        class_sizes = np.array(counts)
        means = (
            sum_over_batches(
                lambda block: np.array(
                    [rows.sum(axis=0) for rows in split_by_class(block)]
                )
            )
            / class_sizes[:, None]
        )

        def compute_scatter_matrices(block: Block) -> np.ndarray:
            deviations = [
                rows - mean
                for rows, mean in zip(split_by_class(block), means, strict=True)
            ]
            return np.array([rows.T @ rows for rows in deviations])

        scatter_matrices = sum_over_batches(compute_scatter_matrices)
        dof = class_sizes - 1
        if self.pooled:
            scatter_matrices = np.array([scatter_matrices.sum(axis=0)] * 2)
            dof = np.full(2, dof.sum())
        eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrices)
        if (dof < means.shape[1]).any() or (
            eigenvalues[:, 0] <= SINGULAR_RATIO * eigenvalues[:, -1]
        ).any():
            return GaussianModel(means, None, 0.0)
        variances = eigenvalues / dof[:, None]
        return _build_model_with_priors(
            means, eigenvectors / np.sqrt(variances)[:, None, :], variances, counts
        )
