"""Feature standardisation: convert 30 raw values into the 32 model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    raise_error,
    stddev_pop,
    struct,
    when,
)

from txnrisk.columns import (
    FEATURE_COLUMNS,
    FEATURE_COUNT,
    FEATURES_COLUMN,
    INPUT_NAMES,
    PROCESSED_COLUMNS,
    RAW_COLUMNS,
    SCALED_COLUMNS,
)
from txnrisk.functions.features import day_of, hour_of
from txnrisk.functions.numbers import sql_double
from txnrisk.operators.rows import with_derived_features
from txnrisk.session import create_local_df
from txnrisk.sources import files
from txnrisk.sources.reports import write_table
from txnrisk.sources.tables import SCHEMAS, read_with_schema, table_path

MISSING_SCALER_MESSAGE = "Raw input cannot be scored without a scaler"


def scaling_moments(transactions_df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of time, amount, hour and day. Constant features get scale 1."""
    moments = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("row_count"),
            avg(name).alias("mean"),
            when(F.min(name) == F.max(name), 1.0)
            .otherwise(stddev_pop(name))
            .alias("scale"),
        )
        for name in SCALED_COLUMNS
    )
    return (
        with_derived_features(transactions_df)
        .agg(array(*moments).alias("moments"))
        .select(inline("moments"))
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that holds the center and scale of each model input, in feature order."""

    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(cls, transactions_df: DataFrame) -> Scaler:
        """Fit the scaler on complete transactions. The anonymised features are left unscaled."""
        return cls.from_moments(scaling_moments(transactions_df))

    @classmethod
    def from_moments(cls, moments_df: DataFrame) -> Scaler:
        """Build a scaler from the four rows returned by ``scaling_moments``."""
        feature_stats = {
            row.feature: (row.mean, row.scale)
            for row in moments_df.collect()
            if row.row_count
        }
        return cls(
            *zip(
                *(feature_stats.get(name, (0.0, 1.0)) for name in FEATURE_COLUMNS),
                strict=True,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        """Load the scaler from ``folder``. Raise if it is missing or does not match the model inputs."""
        path = files.require_path(
            spark, table_path(folder, "serving_features"), "scaler"
        )
        rows = (
            read_with_schema(spark, path, "serving_features")
            .orderBy("feature_pos")
            .head(FEATURE_COUNT + 1)
        )
        if tuple(row.feature_name for row in rows) != INPUT_NAMES:
            raise ValueError(
                f"The scaler at {path} does not list the {FEATURE_COUNT} model inputs in order"
            )
        return cls(tuple(row.center for row in rows), tuple(row.spread for row in rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the scaler to ``folder`` as the ``serving_features`` table, with one row per input."""
        rows = zip(
            INPUT_NAMES, range(FEATURE_COUNT), self.centers, self.spreads, strict=True
        )
        scaler_df = create_local_df(spark, rows, SCHEMAS["serving_features"])
        write_table(scaler_df.coalesce(1), table_path(folder, "serving_features"))

    def _inputs(self, raw_exprs: Sequence[str]) -> list[Column]:
        # Skip no-op scaling to keep the generated code small enough for the JVM to compile.
        scaled_exprs = (
            (
                expr
                if (center, scale) == (0, 1)
                else f"({expr} - {sql_double(center)}) / {sql_double(scale)}"
            )
            for expr, center, scale in zip(
                raw_exprs, self.centers[:-2], self.spreads[:-2], strict=True
            )
        )
        seconds = F.expr(raw_exprs[0])
        hour = (hour_of(seconds) - self.centers[-2]) / self.spreads[-2]
        day = (day_of(seconds) - self.centers[-1]) / self.spreads[-1]
        return [*map(F.expr, scaled_exprs), hour, day]

    def inputs_from_columns(self, raw_cols: Sequence[str] = RAW_COLUMNS) -> Column:
        """Build the feature vector from 30 raw columns."""
        return array(*self._inputs([f"double(`{name}`)" for name in raw_cols]))

    def inputs_from_array(self, array_col: str) -> Column:
        """Build the feature vector from an array column of 30 raw values."""
        return array(
            *self._inputs(
                [f"get(`{array_col}`, {index})" for index in range(len(RAW_COLUMNS))]
            )
        )

    def processed_columns(self) -> list[Column]:
        """Return one named column per model input, computed from the raw columns."""
        return [
            value.alias(name)
            for value, name in zip(
                self._inputs(RAW_COLUMNS), PROCESSED_COLUMNS, strict=True
            )
        ]

    def transform(self, transactions_df: DataFrame) -> DataFrame:
        """Replace the raw columns with a single ``features`` vector."""
        return transactions_df.withColumn(
            FEATURES_COLUMN, self.inputs_from_columns()
        ).drop(*RAW_COLUMNS)


def model_inputs(array_col: str, is_raw: Column, scaler: Scaler | None) -> Column:
    """The feature vector for an array of raw or processed values. A raw row without a scaler fails the job."""
    scaled_features = (
        scaler.inputs_from_array(array_col)
        if scaler
        else raise_error(lit(MISSING_SCALER_MESSAGE))
    )
    return when(is_raw, scaled_features).otherwise(col(array_col))
