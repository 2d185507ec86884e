"""Baseline models that ignore the features. Every other model must outperform them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN
from txnrisk.functions.numbers import DEFAULT_SEED, seeded_uniform
from txnrisk.models.base import OUTPUT, ArrayModel, Learner
from txnrisk.models.training import TrainingSet


@dataclass(frozen=True)
class BaselineModel(ArrayModel):
    """Outputs 1 with probability ``chance``, otherwise 0. Seeded by the row key, or the features if there is no key."""

    chance: float
    seed: int

    def transform(self, df: DataFrame) -> DataFrame:
        prediction = (
            seeded_uniform(
                self.seed,
                "baseline",
                KEY_COLUMN if KEY_COLUMN in df.columns else FEATURES_COLUMN,
            )
            < self.chance
        )
        return df.withColumn(
            OUTPUT, when(col(FEATURES_COLUMN).isNotNull(), prediction.cast("double"))
        )


@dataclass(frozen=True)
class Baseline(Learner):
    """Predicts the majority class or, if ``stratified``, predicts fraud at random at the training set's fraud rate."""

    stratified: bool = False
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> BaselineModel:
        counts = train.counts
        if not counts.total:
            raise ValueError("The training set is empty")
        fraud_probability = (
            counts.frauds / counts.total
            if self.stratified
            else float(counts.frauds > counts.non_frauds)
        )
        return BaselineModel(fraud_probability, self.seed)
