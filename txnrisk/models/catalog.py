"""Model configurations compared by the benchmarks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame

from txnrisk.functions.numbers import DEFAULT_SEED
from txnrisk.models.anomaly import IsolationForest, OneClassSvm
from txnrisk.models.base import Learner, Model
from txnrisk.models.baselines import Baseline
from txnrisk.models.boosting import Boosting
from txnrisk.models.forests import Forest
from txnrisk.models.gaussian import DiscriminantAnalysis, NaiveBayes
from txnrisk.models.linear import (
    OnlineLinearClassifier,
    PenalizedLinear,
    StochasticLogistic,
)
from txnrisk.models.mllib import MllibLearner
from txnrisk.models.neighbors import LocalOutlierFactor, NearestNeighbors
from txnrisk.models.network import NeuralNetwork
from txnrisk.models.stumps import BoostedStumps
from txnrisk.models.training import TrainingSet
from txnrisk.operators.resampling import Smote, SmoteTomek, Undersampling

CHAMPION = "weighted_boosting"


@dataclass(frozen=True)
class ResampledLearner(Learner):
    """Fits ``learner`` on a resampled training set. Scoring data is never resampled."""

    sampler: Callable[[DataFrame], DataFrame]
    learner: Learner

    def settings(self) -> dict[str, Any]:
        return {"sampler": self.sampler, **self.learner.settings()}

    def fit(self, train: TrainingSet) -> Model:
        resampled = train.once(
            self.sampler, lambda: type(train)(self.sampler(train.rows))
        )
        return self.learner.fit(resampled)


class CatalogEntry(NamedTuple):
    """A learner with the tags that describe it in reports."""

    learner: Learner
    model_family: str
    imbalance_strategy: str
    model_type: str = "supervised"

    def with_settings(self, **overrides: Any) -> CatalogEntry:
        """Return a copy of this entry with the given learner settings overridden."""
        return self._replace(learner=replace(self.learner, **overrides))


def _decision_tree_entry(max_depth: int) -> CatalogEntry:
    params = {"maxDepth": max_depth, "maxBins": 128, "seed": DEFAULT_SEED}
    return CatalogEntry(
        MllibLearner(DecisionTreeClassifier, params, balanced=True), "tree", _BALANCED
    )


def _anomaly_detector_entry(learner: Learner) -> CatalogEntry:
    return CatalogEntry(
        learner, "anomaly_detection", "train_on_normal_class", "anomaly"
    )


_BALANCED = "class_weight_balanced"

_DEPTHWISE = Boosting(
    max_depth=5,
    subsample=0.8,
    colsample_bytree=0.8,
    min_child_weight=1.0,
    reg_lambda=1.0,
)
_LEAFWISE = Boosting(num_leaves=31, min_child_samples=20)
_SYMMETRIC = Boosting(max_depth=6, symmetric=True, reg_lambda=3.0)
_EXTRA_TREES = Forest(sample="all", random_cuts=True)
_BALANCED_SAMPLES = Forest(sample="balanced", balanced=False)

MODELS: dict[str, CatalogEntry] = {
    "dummy_most_frequent": CatalogEntry(Baseline(), "baseline", "none"),
    "dummy_stratified": CatalogEntry(Baseline(stratified=True), "baseline", "none"),
    "logistic_regression": CatalogEntry(PenalizedLinear("log"), "linear", _BALANCED),
    "ridge_classifier": CatalogEntry(
        PenalizedLinear("squared", l2=2.0), "linear", _BALANCED
    ),
    "sgd_log_loss": CatalogEntry(StochasticLogistic(), "linear", _BALANCED),
    "passive_aggressive": CatalogEntry(
        OnlineLinearClassifier("passive_aggressive"), "linear", _BALANCED
    ),
    "perceptron": CatalogEntry(
        OnlineLinearClassifier("perceptron"), "linear", _BALANCED
    ),
    "linear_svm": CatalogEntry(
        PenalizedLinear("squared_hinge", penalize_intercept=True, max_iter=5000),
        "svm",
        _BALANCED,
    ),
    "gaussian_naive_bayes": CatalogEntry(NaiveBayes(), "naive_bayes", "none"),
    "linear_discriminant": CatalogEntry(
        DiscriminantAnalysis(pooled=True), "discriminant_analysis", "none"
    ),
    "quadratic_discriminant": CatalogEntry(
        DiscriminantAnalysis(pooled=False), "discriminant_analysis", "none"
    ),
    "knn_classifier": CatalogEntry(
        NearestNeighbors(), "neighbors", "distance_weighting"
    ),
    "decision_tree": _decision_tree_entry(10),
    "extra_tree": CatalogEntry(
        replace(_EXTRA_TREES, n_estimators=1, max_depth=10), "tree", _BALANCED
    ),
    "random_forest": CatalogEntry(Forest(), "ensemble", _BALANCED),
    "extra_trees": CatalogEntry(_EXTRA_TREES, "ensemble", _BALANCED),
    "bagging_trees": CatalogEntry(
        Forest(100, max_depth=10, max_features="all"),
        "ensemble",
        "base_estimator_class_weight",
    ),
    "adaboost": CatalogEntry(BoostedStumps(), "boosting", "none_baseline"),
    "gradient_boosting": CatalogEntry(
        Boosting(300, max_depth=3, second_order=False), "boosting", "none_baseline"
    ),
    "hist_gradient_boosting": CatalogEntry(
        replace(_LEAFWISE, n_estimators=300), "boosting", "none_baseline"
    ),
    "weighted_boosting": CatalogEntry(
        replace(_DEPTHWISE, class_weight="positive"), "boosting", "scale_pos_weight"
    ),
    "leafwise_boosting": CatalogEntry(
        replace(_LEAFWISE, class_weight="balanced"), "boosting", _BALANCED
    ),
    "symmetric_boosting": CatalogEntry(
        replace(_SYMMETRIC, class_weight="balanced"), "boosting", _BALANCED
    ),
    "balanced_random_forest": CatalogEntry(
        _BALANCED_SAMPLES, "imbalance_ensemble", "balanced_bootstrap"
    ),
    "easy_ensemble": CatalogEntry(
        BoostedStumps(50, learning_rate=1.0, members=20, undersample="per_member"),
        "imbalance_ensemble",
        "under_sampling_ensemble",
    ),
    "rusboost": CatalogEntry(
        BoostedStumps(undersample="per_stump"),
        "imbalance_ensemble",
        "random_under_sampling_boosting",
    ),
    "neural_network": CatalogEntry(NeuralNetwork(), "neural_network", "none_baseline"),
    "isolation_forest": _anomaly_detector_entry(IsolationForest()),
    "local_outlier_factor": _anomaly_detector_entry(LocalOutlierFactor()),
    "one_class_svm": _anomaly_detector_entry(OneClassSvm()),
}

_SAMPLERS = {
    "smote": Smote(),
    "random_undersampling": Undersampling(),
    "smote_tomek": SmoteTomek(),
}
_UNWEIGHTED = {
    "logistic_regression": PenalizedLinear("log", balanced=False),
    "random_forest": Forest(balanced=False),
    "extra_trees": replace(_EXTRA_TREES, balanced=False),
    "weighted_boosting": replace(_DEPTHWISE, n_estimators=300),
    "leafwise_boosting": replace(_LEAFWISE, n_estimators=300),
}

RESAMPLED_MODELS: dict[str, CatalogEntry] = {
    f"{strategy}_{name}": CatalogEntry(
        ResampledLearner(sampler, learner), "resampling", strategy
    )
    for strategy, sampler in _SAMPLERS.items()
    for name, learner in _UNWEIGHTED.items()
}

FULL_CATALOG: dict[str, CatalogEntry] = MODELS | RESAMPLED_MODELS

SMALL_CATALOG: dict[str, CatalogEntry] = {
    "dummy_most_frequent": MODELS["dummy_most_frequent"],
    "logistic_regression": MODELS["logistic_regression"],
    "gaussian_naive_bayes": MODELS["gaussian_naive_bayes"],
    "decision_tree": _decision_tree_entry(8),
    "random_forest": MODELS["random_forest"],
    "extra_trees": MODELS["extra_trees"],
    "gradient_boosting": MODELS["gradient_boosting"].with_settings(n_estimators=200),
    "adaboost": MODELS["adaboost"].with_settings(n_estimators=200),
    "hist_gradient_boosting": MODELS["hist_gradient_boosting"],
    "weighted_boosting": MODELS["weighted_boosting"].with_settings(n_estimators=300),
    "leafwise_boosting": MODELS["leafwise_boosting"].with_settings(n_estimators=300),
}
