"""Training queries for each model in the catalog. Every model is saved and reloaded before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.columns import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN, SPLIT_COLUMN
from txnrisk.functions.features import is_complete, is_labelled
from txnrisk.models.base import OUTPUT, Model
from txnrisk.models.catalog import MODELS
from txnrisk.models.training import TrainingSet
from txnrisk.operators.relational import with_columns_computed_once
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.scoring import with_fraud_score
from txnrisk.operators.splitting import Splits, split_and_scale
from txnrisk.plans.training import fit_and_save
from txnrisk.session import create_local_df, new_scratch_path, spread
from txnrisk.sources.tables import read_table


def _build_splits(spark: SparkSession, data_dir: str) -> Splits:
    return split_and_scale(read_table(spark, data_dir, "card_transactions"))


def _fit_model(model_name: str, train: TrainingSet, scaler: Scaler) -> Model:
    return fit_and_save(
        MODELS[model_name].learner,
        train,
        scaler,
        new_scratch_path(train.spark, model_name),
    )


def _fit_and_score_splits(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Fit on the train split and score all splits, including the raw model output if it is not a probability."""
    splits = _build_splits(spark, data_dir)
    with TrainingSet(splits.part("train")) as train:
        model = _fit_model(model_name, train, splits.scaler)
    raw_output = (
        []
        if model.output_kind == "probability"
        else [col(OUTPUT).alias(model.output_kind)]
    )
    scored = with_fraud_score(splits.rows, model, [SPLIT_COLUMN], keep_features=False)
    return scored.select(KEY_COLUMN, SPLIT_COLUMN, LABEL_COLUMN, *raw_output, "score")


def _fit_on_all_transactions(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[Model, DataFrame]:
    """Fit on all complete, labelled transactions and return the model with scaled features for all complete rows."""
    complete_df = spread(
        read_table(spark, data_dir, "card_transactions").filter(is_complete()),
        reused=True,
    )
    scaler = Scaler.fit(complete_df.filter(is_labelled()))
    scaled_df = scaler.transform(complete_df)
    with TrainingSet(scaled_df.filter(is_labelled())) as train:
        return _fit_model(model_name, train, scaler), scaled_df


def _fit_coefficients(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    model, _ = _fit_on_all_transactions(spark, data_dir, model_name)
    terms = zip((*FEATURE_COLUMNS, "intercept"), model.coefficients, strict=True)
    return create_local_df(spark, terms, "term string, coefficient double").withColumn(
        "objective", lit(model.objective)
    )


def _log_odds(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    model, scaled_df = _fit_on_all_transactions(spark, data_dir, model_name)
    scored = with_columns_computed_once(scaled_df, log_odds=model.log_odds(spark))
    return scored.select(
        KEY_COLUMN, "log_odds", (col("log_odds") >= 0).cast("int").alias("prediction")
    )


def train_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from a majority-class baseline and a random baseline that samples at the training fraud rate."""
    splits = _build_splits(spark, data_dir)
    with TrainingSet(splits.part("train")) as train:
        models = {
            name: _fit_model(name, train, splits.scaler)
            for name in ("dummy_most_frequent", "dummy_stratified")
        }
    fraud_rate = lit(train.counts.frauds / train.counts.total).alias(
        "train_fraud_share"
    )
    most_frequent, stratified = (
        with_fraud_score(splits.rows, model).withColumn("model_name", lit(name))
        for name, model in models.items()
    )
    return most_frequent.union(stratified).select(
        "model_name", KEY_COLUMN, SPLIT_COLUMN, LABEL_COLUMN, fraud_rate, "score"
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression with an L2 penalty and return its coefficients."""
    return _fit_coefficients(spark, data_dir, "logistic_regression")


def train_ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced least-squares classifier with an L2 penalty and return its coefficients."""
    return _fit_coefficients(spark, data_dir, "ridge_classifier").drop("objective")


def train_sgd_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced log-loss model by stochastic gradient descent and return its coefficients."""
    return _fit_coefficients(spark, data_dir, "sgd_log_loss")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced linear SVM with squared hinge loss and return its coefficients."""
    return _fit_coefficients(spark, data_dir, "linear_svm")


def train_passive_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced passive-aggressive classifier and return its margins and scores."""
    return _fit_and_score_splits(spark, data_dir, "passive_aggressive")


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced perceptron and return its margins and scores."""
    return _fit_and_score_splits(spark, data_dir, "perceptron")


def train_gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and return log-odds for all complete transactions."""
    return _log_odds(spark, data_dir, "gaussian_naive_bayes")


def train_linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear discriminant analysis (per-class means, pooled covariance) and return log-odds."""
    return _log_odds(spark, data_dir, "linear_discriminant")


def train_quadratic_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quadratic discriminant analysis (per-class means and covariances) and return log-odds."""
    return _log_odds(spark, data_dir, "quadratic_discriminant")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "decision_tree")


def train_extra_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced tree with random split thresholds and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "extra_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "random_forest")


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced forest with random split thresholds and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "extra_trees")


def train_bagging_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bagged class-balanced trees without feature subsampling and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "bagging_trees")


def train_balanced_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest that samples both classes equally for each tree and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "balanced_random_forest")


def train_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost with decision stumps and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "adaboost")


def train_easy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted stumps on separate balanced undersamples and return their mean score."""
    return _fit_and_score_splits(spark, data_dir, "easy_ensemble")


def train_rusboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted stumps, each on a new balanced undersample, and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "rusboost")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow, unweighted gradient-boosted trees and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "gradient_boosting")


def train_hist_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unweighted boosted trees with a maximum leaf count and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "hist_gradient_boosting")


def train_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the champion model (depth-wise boosted trees with the fraud class upweighted) and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "weighted_boosting")


def train_leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted trees with leaf-wise (best-first) growth and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "leafwise_boosting")


def train_symmetric_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted symmetric trees (one shared split per level) and return their scores."""
    return _fit_and_score_splits(spark, data_dir, "symmetric_boosting")


def train_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small feed-forward neural network and return its scores."""
    return _fit_and_score_splits(spark, data_dir, "neural_network")


def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on legitimate transactions and return anomaly scores."""
    return _fit_and_score_splits(spark, data_dir, "isolation_forest")


def train_one_class_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a kernel one-class SVM on legitimate transactions and score by distance outside the decision boundary."""
    return _fit_and_score_splits(spark, data_dir, "one_class_svm")


def train_knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled transactions by a distance-weighted vote of their seven nearest labelled neighbours."""
    model, scaled_df = _fit_on_all_transactions(spark, data_dir, "knn_classifier")
    return model.votes(scaled_df.filter(~is_labelled())).withColumnRenamed(
        OUTPUT, "score"
    )


def train_local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local outlier factor and score for transactions not labelled as legitimate."""
    model, scaled_df = _fit_on_all_transactions(spark, data_dir, "local_outlier_factor")
    scored = with_fraud_score(scaled_df.filter(~col(LABEL_COLUMN).eqNullSafe(0)), model)
    return scored.select(
        KEY_COLUMN, LABEL_COLUMN, col(OUTPUT).alias("outlier_factor"), "score"
    )
