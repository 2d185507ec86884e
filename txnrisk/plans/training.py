"""Train and save a single model."""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnrisk.columns import SPLIT_COLUMN
from txnrisk.functions.metrics import DEFAULT_COSTS, Costs
from txnrisk.models.base import Learner, Model
from txnrisk.models.catalog import CHAMPION, FULL_CATALOG
from txnrisk.models.store import load_model, save_model, save_threshold
from txnrisk.models.training import TrainingSet
from txnrisk.operators.evaluation import build_scorecards
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.scoring import fit_score_scale
from txnrisk.sources.splits import read_splits


def fit_and_save(
    learner: Learner, training_set: TrainingSet, scaler: Scaler, model_path: str
) -> Model:
    """Fit a model, save it with its scaler, and return the reloaded model as downstream jobs would see it."""
    return load_model(
        training_set.spark,
        save_model(training_set.spark, learner.fit(training_set), model_path, scaler),
    )


def train_model(
    spark: SparkSession,
    splits_folder: str,
    model_path: str,
    model_name: str = CHAMPION,
    costs: Costs = DEFAULT_COSTS,
    learner: Learner | None = None,
) -> Model:
    """Fit a catalog model, or ``learner`` if provided, on the stored training split and save it for scoring.

    Also saves the scaler, the minimum-cost validation threshold and, for models that do not output
    probabilities, the validation score range.
    """
    splits = read_splits(spark, splits_folder)
    with TrainingSet(splits.part("train")) as training_set:
        model, scores = fit_score_scale(
            splits.part("valid"),
            (learner or FULL_CATALOG[model_name].learner).fit(training_set),
        )
    save_model(spark, model, model_path, splits.scaler)
    if scorecard := build_scorecards(scores, [SPLIT_COLUMN], costs).first():
        save_threshold(
            spark, model_path, scorecard.best_cost_threshold, "best_cost_threshold"
        )
    return load_model(spark, model_path)
