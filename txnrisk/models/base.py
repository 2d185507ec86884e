"""Base classes for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import TYPE_CHECKING, Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, when

from txnrisk.columns import FEATURES_COLUMN
from txnrisk.functions.numbers import min_max_scale
from txnrisk.session import create_local_df, broadcast_state
from txnrisk.sources import files
from txnrisk.sources.reports import write_table
from txnrisk.vectors import to_matrix, to_vectors

if TYPE_CHECKING:
    from txnrisk.models.training import TrainingSet

OUTPUT = "output"

_PARAMETER_SCHEMA = "name string, shape array<bigint>, values array<double>"


class Model(ABC):
    """A fitted model. Its output is always higher for more suspicious rows."""

    @property
    def output_kind(self) -> str:
        """The output type: ``probability``, ``margin`` or ``anomaly``. The last two need scaling to become scores."""
        return "probability"

    def score(self, output: Column) -> Column | None:
        """Convert a raw output to a score in [0, 1], or return None if the model defines no scaling."""
        return output if self.output_kind == "probability" else None

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add an ``output`` column computed from ``features``. Rows with null features are kept with a null output."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the model's tables to ``folder`` and return the additional metadata that ``read`` requires."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str, **details: Any) -> Self:
        """Load a model saved by ``write``."""


@dataclass(frozen=True)
class ScaledModel(Model):
    """Min-max scales a margin or anomaly model's outputs to scores. Outputs outside [``low``, ``high``] are clamped."""

    model: Model
    low: float
    high: float

    @property
    def output_kind(self) -> str:
        return self.model.output_kind

    def score(self, output: Column) -> Column:
        clamped = (
            when(output < self.low, self.low)
            .when(output > self.high, self.high)
            .otherwise(output)
        )
        return when(
            output.isNotNull(), min_max_scale(clamped, lit(self.low), lit(self.high))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"low": self.low, "high": self.high}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **details: Any) -> Self:
        return cls(**details)


class Learner(ABC):
    """A training algorithm and its hyperparameters. Subclasses are frozen dataclasses."""

    @abstractmethod
    def fit(self, train: TrainingSet) -> Model:
        """Fit a model on ``train``."""

    def settings(self) -> dict[str, Any]:
        """Return the hyperparameters by name, for the run log."""
        return {field.name: getattr(self, field.name) for field in fields(self)}


def apply_to_feature_batches(
    spark: SparkSession, func: Callable[[np.ndarray], np.ndarray], many: bool = False
) -> Column:
    """Apply ``func`` to Arrow batches of ``features``, returning a double per row, or an array if ``many`` is set.

    ``func`` and the fitted state it references are broadcast once. Null features produce null.
    """
    broadcast_func = broadcast_state(spark, func)

    def apply(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(
                len(vectors), pa.list_(pa.float64()) if many else pa.float64()
            )
        results = broadcast_func.value(to_matrix(vectors.drop_null()))
        results = to_vectors(results) if many else pa.array(results)
        return (
            results
            if is_valid.all()
            else results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
        )

    return arrow_udf(apply, "array<double>" if many else "double")(FEATURES_COLUMN)


class ArrayModel(Model):
    """Base class for dataclass models of small arrays and scalars. Each array is stored as a row of one table."""

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        arrays = {
            name: value
            for name, value in values.items()
            if isinstance(value, np.ndarray)
        }
        rows = [(name, array.shape, array.ravel()) for name, array in arrays.items()]
        write_table(
            create_local_df(spark, rows, _PARAMETER_SCHEMA).coalesce(1),
            files.join_path(folder, "parameters"),
        )
        return {name: value for name, value in values.items() if name not in arrays}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **details: Any) -> Self:
        params_df = spark.read.schema(_PARAMETER_SCHEMA).parquet(
            files.join_path(folder, "parameters")
        )
        rows = params_df.head(len(fields(cls)))
        return cls(
            **{name: np.reshape(values, shape) for name, shape, values in rows},
            **details,
        )
