"""Wrap any ``pyspark.ml`` classifier as a learner, for use in a model catalog or hyperparameter search."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, struct, when

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN, LABEL_COLUMN
from txnrisk.models.base import OUTPUT, Learner, Model
from txnrisk.models.training import TrainingSet, block_count
from txnrisk.sources import files

# Weights are rounded to multiples of this, so MLlib sums them exactly and tied splits stay tied in every run.
WEIGHT_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class MllibModel(Model):
    """A fitted MLlib classifier. Outputs the fraud probability if available, otherwise the margin."""

    fitted: PipelineModel

    @property
    def output_kind(self) -> str:
        return (
            "probability"
            if self.fitted.stages[-1].hasParam("probabilityCol")
            else "margin"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # MLlib rejects null vectors, so substitute a zero vector and discard its prediction.
        features = coalesce(
            FEATURES_COLUMN, array_repeat(lit(0.0), self.fitted.stages[-1].numFeatures)
        )
        input_df = df.select(
            struct("*").alias("row"), array_to_vector(features).alias("features")
        )
        score_vector = col(
            "probability" if self.output_kind == "probability" else "rawPrediction"
        )
        output = when(
            col("row")[FEATURES_COLUMN].isNotNull(), vector_to_array(score_vector)[1]
        )
        return self.fitted.transform(input_df).select("row.*", output.alias(OUTPUT))

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.fitted.write().overwrite().save(
            files.claim_output_path(spark, files.join_path(folder, "mllib"))
        )
        return {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(PipelineModel.load(files.join_path(folder, "mllib")))


@dataclass(frozen=True)
class MllibLearner(Learner):
    """An MLlib ``classifier`` class with its ``params``, optionally fitted with balanced class weights."""

    classifier: type[Estimator]
    params: dict[str, Any] = field(default_factory=dict)
    balanced: bool = False

    def settings(self) -> dict[str, Any]:
        return {
            "classifier": self.classifier.__name__,
            "balanced": self.balanced,
            **self.params,
        }

    def fit(self, train: TrainingSet) -> MllibModel:
        weights = (
            train.class_weights(self.balanced) / WEIGHT_QUANTIZATION_STEP
        ).round() * WEIGHT_QUANTIZATION_STEP
        # MLlib's sampling depends on partitioning and row order, so repartition and sort by key for determinism.
        sorted_df = train.rows.repartition(
            block_count(train.counts.total), KEY_COLUMN
        ).sortWithinPartitions(KEY_COLUMN)
        train_df = sorted_df.select(
            array_to_vector(col(FEATURES_COLUMN)).alias("features"),
            col(LABEL_COLUMN).cast("double").alias("label"),
            lit(weights.tolist())[col(LABEL_COLUMN)].alias("weight"),
        )
        weight_params = {"weightCol": "weight"} if self.balanced else {}
        return MllibModel(
            PipelineModel(
                [self.classifier(**self.params, **weight_params).fit(train_df)]
            )
        )
