"""Tests for linear, Gaussian, neural and anomaly models, checked against their defining equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression

from tests.samples import (
    collect_sorted_by_key,
    generate_classification_data,
    create_features_df,
)
from txnrisk.models.anomaly import IsolationForest, OneClassSvm
from txnrisk.models.baselines import Baseline
from txnrisk.models.gaussian import DiscriminantAnalysis, NaiveBayes
from txnrisk.models.linear import PenalizedLinear, StochasticLogistic
from txnrisk.models.mllib import MllibLearner
from txnrisk.models.network import NetworkModel
from txnrisk.models.training import TrainingSet
from txnrisk.operators.scoring import with_fraud_score

POINTS, LABELS = generate_classification_data(800)
DESIGN_MATRIX = np.column_stack([POINTS, np.ones(len(POINTS))])
SIGNS = 2.0 * LABELS - 1
WEIGHTS = len(LABELS) / (2 * np.bincount(LABELS))[LABELS]


@pytest.fixture(scope="module")
def train(spark):
    with TrainingSet(create_features_df(spark, POINTS, LABELS)) as training_set:
        yield training_set


def test_logistic_regression_matches_mllib(train):
    model = PenalizedLinear("log").fit(train)
    mllib_params = {"regParam": 1 / len(LABELS), "standardization": False, "tol": 1e-12}
    mllib_model = MllibLearner(LogisticRegression, mllib_params, balanced=True).fit(
        train
    )
    np.testing.assert_allclose(
        *(
            collect_sorted_by_key(fitted.transform(train.rows), "output")
            for fitted in (model, mllib_model)
        ),
        atol=1e-4,
    )
    loss = WEIGHTS @ np.logaddexp(0, -SIGNS * (DESIGN_MATRIX @ model.coefficients))
    assert model.objective == pytest.approx(
        loss + (model.coefficients[:-1] ** 2).sum() / 2
    )


def test_ridge_solves_the_normal_equations(train):
    penalty = np.diag([1.0] * 6 + [0.0])
    expected = np.linalg.solve(
        DESIGN_MATRIX.T * WEIGHTS @ DESIGN_MATRIX + penalty,
        DESIGN_MATRIX.T * WEIGHTS @ SIGNS,
    )
    np.testing.assert_allclose(
        PenalizedLinear("squared", l2=2.0).fit(train).coefficients, expected, rtol=1e-10
    )


def test_linear_svc_converges_to_stationary_point(train):
    coefficients = (
        PenalizedLinear("squared_hinge", penalize_intercept=True)
        .fit(train)
        .coefficients
    )
    slack = np.maximum(0, 1 - SIGNS * (DESIGN_MATRIX @ coefficients))
    np.testing.assert_allclose(
        2 * (WEIGHTS * slack * SIGNS) @ DESIGN_MATRIX, coefficients, atol=1e-6
    )


@pytest.mark.parametrize("separation", [0.0, 20.0])
def test_sgd_converges_near_minimum(spark, separation):
    with TrainingSet(
        create_features_df(spark, POINTS + separation * LABELS[:, None], LABELS)
    ) as train:
        minimum = PenalizedLinear("log", l2=1e-4 * len(LABELS)).fit(
            train
        ).objective / len(LABELS)
        assert minimum <= StochasticLogistic().fit(train).objective <= 1.01 * minimum


def test_non_probabilistic_classifier_uses_min_max_scaled_margins(train):
    model = MllibLearner(LinearSVC, {"maxIter": 5}).fit(train)
    scores = collect_sorted_by_key(with_fraud_score(train.rows, model), "score")
    assert (model.output_kind, scores.min(), scores.max()) == ("margin", 0, 1)
    assert scores[LABELS == 1].mean() > scores[LABELS == 0].mean()


def class_covariances(kind: str) -> list[np.ndarray]:
    points_by_class = [POINTS[LABELS == label] for label in (0, 1)]
    if kind == "independent":
        return [
            np.diag(points.var(axis=0) + 1e-9 * POINTS.var(axis=0).max())
            for points in points_by_class
        ]
    pooled = sum(np.cov(points.T) * (len(points) - 1) for points in points_by_class) / (
        len(POINTS) - 2
    )
    return [
        pooled if kind == "pooled" else np.cov(points.T) for points in points_by_class
    ]


@pytest.mark.parametrize(
    ("learner", "kind"),
    [
        (NaiveBayes(), "independent"),
        (DiscriminantAnalysis(), "pooled"),
        (DiscriminantAnalysis(False), "separate"),
    ],
)
def test_gaussian_log_odds_match_class_densities(spark, train, learner, kind):
    joint_log_likelihoods = []
    for label, covariance in enumerate(class_covariances(kind)):
        deviations = POINTS - POINTS[LABELS == label].mean(axis=0)
        squared_mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        joint_log_likelihoods.append(
            np.log((LABELS == label).mean())
            - (squared_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )
    actual = collect_sorted_by_key(
        train.rows.withColumn("log_odds", learner.fit(train).log_odds(spark)),
        "log_odds",
    )
    np.testing.assert_allclose(
        actual, joint_log_likelihoods[1] - joint_log_likelihoods[0], atol=1e-10
    )


def test_singular_covariance_produces_null_outputs(spark):
    with TrainingSet(
        create_features_df(
            spark, np.column_stack([POINTS, POINTS[:, 0] - POINTS[:, 1]]), LABELS
        )
    ) as train:
        assert set(
            collect_sorted_by_key(
                DiscriminantAnalysis().fit(train).transform(train.rows), "output"
            )
        ) == {None}


def test_backpropagation_matches_finite_differences():
    parameters = np.random.default_rng(0).normal(size=7 * 4 + 5 * 3 + 4) / 2

    def loss(values: np.ndarray) -> float:
        model = NetworkModel(values, [6, 4, 3, 1])
        penalty = 0.3 / 2 * sum((weights**2).sum() for weights, _ in model.layers())
        return (
            np.logaddexp(0, -SIGNS * model.activations(POINTS)[-1]).sum() + penalty
        ) / len(POINTS)

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-7
        for step in 1e-7 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        NetworkModel(parameters, [6, 4, 3, 1]).gradient(POINTS, LABELS, 0.3),
        expected,
        atol=1e-6,
    )


def test_baselines_ignore_the_features(spark, train):
    assert not collect_sorted_by_key(
        Baseline().fit(train).transform(train.rows), "output"
    ).any()
    majority_fraud_train = TrainingSet(create_features_df(spark, POINTS, 1 - LABELS))
    assert collect_sorted_by_key(
        Baseline().fit(majority_fraud_train).transform(train.rows), "output"
    ).all()
    sampled_labels = collect_sorted_by_key(
        Baseline(stratified=True).fit(train).transform(train.rows), "output"
    )
    assert sampled_labels.mean() == pytest.approx(LABELS.mean(), abs=0.05)
    assert abs(np.corrcoef(sampled_labels, LABELS)[0, 1]) < 0.15


@pytest.mark.parametrize("rows", [1, 100, 1000, 30_000])
def test_each_isolation_tree_uses_full_subsample_of_non_fraud_rows(spark, rows):
    points = np.random.default_rng(0).normal(size=(rows + 50, 2))
    model = IsolationForest(20).fit(
        TrainingSet(create_features_df(spark, points, np.arange(rows + 50) < 50))
    )
    assert [tree.cover[0] for tree in model.trees] == [min(rows, 256)] * 20
    inlier_score, outlier_score = model.predict(np.array([[0.0, 0.0], [9.0, -9.0]]))
    assert 0 < inlier_score <= 0.5 <= outlier_score <= 1


def test_one_class_svm_outlier_fraction_matches_nu(train):
    model = OneClassSvm(nu=0.1, landmarks=32).fit(train)
    assert (model.predict(POINTS[LABELS == 0]) > 0).mean() == pytest.approx(
        0.1, abs=0.01
    )
    inlier_score, outlier_score = model.predict(np.array([[0.0] * 6, [9.0] * 6]))
    assert inlier_score < 0 < outlier_score
