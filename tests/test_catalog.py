"""Tests for the catalog models with their configured hyperparameters."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import create_features_df
from txnrisk.models.catalog import MODELS, RESAMPLED_MODELS
from txnrisk.models.training import TrainingSet
from txnrisk.queries import training

# Minimum ROC AUC and average precision for each model on the combined validation and test splits.
MIN_METRICS = {
    **dict.fromkeys(
        ("weighted_boosting", "leafwise_boosting", "neural_network"), (0.9, 0.6)
    ),
    **dict.fromkeys(
        ("random_forest", "extra_trees", "gradient_boosting", "symmetric_boosting"),
        (0.88, 0.55),
    ),
    **dict.fromkeys(("balanced_random_forest", "hist_gradient_boosting"), (0.88, 0.5)),
    **dict.fromkeys(("adaboost", "easy_ensemble", "bagging_trees"), (0.87, 0.45)),
    **dict.fromkeys(
        ("logistic_regression", "ridge_classifier", "sgd_log_loss", "linear_svm"),
        (0.85, 0.4),
    ),
    **dict.fromkeys(
        (*RESAMPLED_MODELS, "linear_discriminant", "knn_classifier"), (0.82, 0.4)
    ),
    **dict.fromkeys(("passive_aggressive", "perceptron", "rusboost"), (0.8, 0.35)),
    **dict.fromkeys(("gaussian_naive_bayes", "quadratic_discriminant"), (0.85, 0.2)),
    **dict.fromkeys(
        ("isolation_forest", "local_outlier_factor", "one_class_svm"), (0.75, 0.05)
    ),
    "decision_tree": (0.62, 0.12),
    "extra_tree": (0.55, 0.08),
    **dict.fromkeys(("dummy_most_frequent", "dummy_stratified"), (0.45, 0.01)),
}


def test_fit_raises_on_fraud_only_training_set(spark):
    train = TrainingSet(create_features_df(spark, np.eye(4), [1] * 4))
    for entry in MODELS.values():
        if entry.model_family not in ("baseline", "neighbors"):
            with pytest.raises(ValueError, match="lacks a class|legitimate"):
                entry.learner.fit(train)


def test_margins_are_min_max_scaled_per_split(spark, small_dir):
    for _, split_pdf in (
        training.train_perceptron(spark, small_dir).toPandas().groupby("split_name")
    ):
        np.testing.assert_allclose(
            split_pdf.score,
            (split_pdf.margin - split_pdf.margin.min()) / np.ptp(split_pdf.margin),
            atol=1e-12,
        )
