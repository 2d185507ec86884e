"""Instance-based models. The training rows stay in a DataFrame, and scoring is a k-NN join against it."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_divide,
    when,
)

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN, LABEL_COLUMN
from txnrisk.models.base import OUTPUT, Learner, Model
from txnrisk.models.training import TrainingSet
from txnrisk.operators.neighbors import (
    NeighborIndex,
    knn_self_join,
    with_neighbor_columns,
)
from txnrisk.operators.rows import filter_by_class
from txnrisk.session import materialize
from txnrisk.sources import files
from txnrisk.sources.reports import write_table

# Keeps the density finite when all of a row's neighbours are exact duplicates of it.
DENSITY_EPSILON = 1e-10


def _ordered_sum(value: Column) -> Column:
    """Sum over a row's k neighbours in sorted order, so that identical rows get bitwise-identical results."""
    return aggregate(sort_array(collect_list(value)), lit(0.0), lambda acc, x: acc + x)


def _reachability_distance() -> Column:
    """Return the greater of the distance to a neighbour and that neighbour's k-distance (``radius``)."""
    return greatest("distance", "radius")


@dataclass(frozen=True)
class _InstanceBasedModel(Model):
    rows: DataFrame
    k: int

    def _neighbors(self, queries_df: DataFrame, *columns: str) -> DataFrame:
        pairs_df = materialize(
            NeighborIndex(self.rows, self.k).search(queries_df, skip_self=False)
        )
        return with_neighbor_columns(pairs_df, self.rows.select(KEY_COLUMN, *columns))

    @abstractmethod
    def _outputs(self, queries_df: DataFrame) -> DataFrame:
        """Return the key and ``output`` of each query row."""

    def transform(self, df: DataFrame) -> DataFrame:
        # Add a surrogate key, since rows from requests and uploads have no key to join the outputs back on.
        keyed_df = materialize(
            df.select(
                struct("*").alias("row"),
                monotonically_increasing_id().alias(KEY_COLUMN),
            )
        )
        queries_df = keyed_df.select(KEY_COLUMN, f"row.{FEATURES_COLUMN}").filter(
            col(FEATURES_COLUMN).isNotNull()
        )
        return keyed_df.join(
            self._outputs(queries_df).hint("merge"), KEY_COLUMN, "left"
        ).select("row.*", OUTPUT)

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        write_table(self.rows, files.join_path(folder, "rows"))
        return {"k": self.k}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, k: int) -> Self:
        return cls(spark.read.parquet(files.join_path(folder, "rows")), k)


class NearestNeighborsModel(_InstanceBasedModel):
    """Outputs the mean label of a row's neighbours, weighted by 1 / distance. Exact matches take all the weight."""

    def votes(self, queries_df: DataFrame) -> DataFrame:
        """Return each query row's ``output``, along with its nearest neighbour's key and distance."""
        distance = col("distance")
        label = col(LABEL_COLUMN)
        weight = try_divide(lit(1.0), distance)
        weighted_mean = try_divide(_ordered_sum(weight * label), _ordered_sum(weight))
        return (
            self._neighbors(queries_df, LABEL_COLUMN)
            .groupBy(KEY_COLUMN)
            .agg(
                coalesce(avg(when(distance == 0, label)), weighted_mean).alias(OUTPUT),
                min_by("neighbor_txn_id", "neighbor_no").alias("nearest_txn_id"),
                F.min(distance).alias("nearest_distance"),
            )
        )

    def _outputs(self, queries_df: DataFrame) -> DataFrame:
        return self.votes(queries_df).select(KEY_COLUMN, OUTPUT)


@dataclass(frozen=True)
class NearestNeighbors(Learner):
    """Classifies by a distance-weighted vote of the ``k`` nearest training rows."""

    k: int = 7

    def fit(self, train: TrainingSet) -> NearestNeighborsModel:
        if not train.counts.total:
            raise ValueError("The training set is empty")
        return NearestNeighborsModel(train.rows, self.k)


class LocalOutlierFactorModel(_InstanceBasedModel):
    """Outputs the mean density of a row's non-fraud neighbours, divided by the row's own density."""

    @property
    def output_kind(self) -> str:
        return "anomaly"

    def _outputs(self, queries_df: DataFrame) -> DataFrame:
        mean_density, mean_reachability = (
            _ordered_sum(value) / count("*")
            for value in (col("density"), _reachability_distance())
        )
        outlier_factor = mean_density * (DENSITY_EPSILON + mean_reachability)
        return (
            self._neighbors(queries_df, "radius", "density")
            .groupBy(KEY_COLUMN)
            .agg(outlier_factor.alias(OUTPUT))
        )


@dataclass(frozen=True)
class LocalOutlierFactor(Learner):
    """Computes the local reachability density of every non-fraud row (Breunig et al., 2000)."""

    k: int = 35

    def fit(self, train: TrainingSet) -> LocalOutlierFactorModel:
        if train.counts.non_frauds < 2:
            raise ValueError("At least two legitimate rows are needed")
        non_fraud_df = filter_by_class(train.rows, 0)
        pairs_df = materialize(knn_self_join(non_fraud_df, self.k))
        radii_df = pairs_df.groupBy(KEY_COLUMN).agg(F.max("distance").alias("radius"))
        density_df = (
            with_neighbor_columns(pairs_df, radii_df)
            .groupBy(KEY_COLUMN)
            .agg(
                (1 / (DENSITY_EPSILON + avg(_reachability_distance()))).alias(
                    "density"
                ),
                F.max("distance").alias("radius"),
            )
        )
        # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast the rows.
        return LocalOutlierFactorModel(
            materialize(non_fraud_df.join(density_df.hint("merge"), KEY_COLUMN)), self.k
        )
