"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

Hundreds of ``corr`` aggregates would exceed Spark's code generation limits, and MLlib's correlation matrix
does not support pairwise deletion of missing values. Instead, each task computes centred moments for its
partition using matrix products, and Spark merges the partial results by column pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from txnrisk.functions.features import assemble_vector
from txnrisk.operators.relational import with_extreme_ranks
from txnrisk.session import ship_package
from txnrisk.vectors import to_matrix

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_PARTIAL_SCHEMA = "a int, b int, pairs bigint, products double, " + ", ".join(
    f"{stat}_{side} double" for stat in _PER_COLUMN_STATS for side in "ab"
)


class _Moments(NamedTuple):
    """Square matrices where entry (a, b) summarizes column a over the rows where both a and b are finite."""

    pairs: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merge(self, other: _Moments) -> _Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        pair_counts = self.pairs + other.pairs
        delta = other.mean - self.mean
        weight = other.pairs / np.maximum(pair_counts, 1)
        return _Moments(
            pair_counts,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * self.pairs * weight,
            self.products + other.products + delta * delta.T * self.pairs * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _complete_moments(values: np.ndarray) -> _Moments:
    """Compute moments for rows with no missing values, where all column pairs share the same rows."""
    num_rows, num_columns = values.shape
    mean = values.sum(0) / max(num_rows, 1)
    centred = values - mean
    products = centred.T @ centred
    mean, squares, low, high = (
        np.repeat(stat[:, None], num_columns, axis=1)
        for stat in (
            mean,
            products.diagonal(),
            values.min(0, initial=np.inf),
            values.max(0, initial=-np.inf),
        )
    )
    return _Moments(
        np.full((num_columns, num_columns), num_rows),
        mean,
        squares,
        products,
        low,
        high,
    )


def _pairwise_complete_moments(values: np.ndarray) -> _Moments:
    """Compute moments for rows with missing values, applying pairwise deletion one column at a time."""
    column_moments = []
    for other_index in range(values.shape[1]):
        rows = values[np.isfinite(values[:, other_index])]
        is_finite = np.isfinite(rows)
        pair_counts = is_finite.sum(0)
        x = np.where(is_finite, rows, 0.0)
        y = is_finite * rows[:, [other_index]]
        x_mean = x.sum(0) / np.maximum(pair_counts, 1)
        y_mean = y.sum(0) / np.maximum(pair_counts, 1)
        centred = (x - x_mean) * is_finite
        low = x.min(0, where=is_finite, initial=np.inf)
        high = x.max(0, where=is_finite, initial=-np.inf)
        column_moments.append(
            (
                pair_counts,
                x_mean,
                (centred**2).sum(0),
                (centred * (y - y_mean)).sum(0),
                low,
                high,
            )
        )
    return _Moments(
        *(np.stack(arrays, axis=1) for arrays in zip(*column_moments, strict=True))
    )


def _batch_moments(values: np.ndarray) -> _Moments:
    is_complete = np.isfinite(values).all(axis=1)
    return _complete_moments(values[is_complete]).merge(
        _pairwise_complete_moments(values[~is_complete])
    )


def _partial_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of partial moments per partition and unordered column pair."""
    num_columns = len(columns)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            _batch_moments(to_matrix(batch.column(0))) for batch in batches
        )
        moments = reduce(
            _Moments.merge, batch_moments, _complete_moments(np.empty((0, num_columns)))
        )
        a, b = (index.astype(np.int32) for index in np.triu_indices(num_columns))
        fields = {
            "a": a,
            "b": b,
            "pairs": moments.pairs[a, b],
            "products": moments.products[a, b],
        }
        for stat in _PER_COLUMN_STATS:
            fields |= {
                f"{stat}_a": getattr(moments, stat)[a, b],
                f"{stat}_b": getattr(moments, stat)[b, a],
            }
        yield pa.record_batch(fields)

    ship_package(df.sparkSession)
    vectors_df = df.select(assemble_vector(columns))
    # An all-null row leaves the moments unchanged and ensures every pair is emitted even for empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        array_repeat(lit(None).cast("double"), num_columns)
    )
    return vectors_df.union(null_row_df).mapInArrow(
        summarize_partition, _PARTIAL_SCHEMA
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each ordered pair of ``columns``, with descending and ascending ranks per column.

    The correlation is null if either column is constant over the rows where both are finite.
    """
    pair_count = col("pairs")
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {}
    sum_squares = {}
    has_variance = {}
    for side in "ab":
        mean = col(f"mean_{side}")
        mean_deltas[f"shift_{side}"] = mean - try_divide(
            F.sum(pair_count * mean).over(pair_window),
            F.sum(pair_count).over(pair_window),
        )
        sum_squares[side] = F.sum(
            col(f"squares_{side}") + pair_count * col(f"shift_{side}") ** 2
        )
        has_variance[side] = F.min(f"low_{side}") < F.max(f"high_{side}")
    sum_products = F.sum(col("products") + pair_count * col("shift_a") * col("shift_b"))
    pearson = try_divide(sum_products, sqrt(sum_squares["a"]) * sqrt(sum_squares["b"]))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    ordered_pairs = expr(
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
    )
    matrix_df = (
        _partial_moments(df, columns)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(pair_count).alias("pair_count"),
            when(has_variance["a"] & has_variance["b"], clamped).alias("correlation"),
        )
        .select(ordered_pairs, "pair_count", "correlation")
    )
    column_names = lit(list(columns))
    return with_extreme_ranks(matrix_df, "correlation", "b", ["a"]).select(
        column_names[col("a")].alias("column_a"),
        column_names[col("b")].alias("column_b"),
        "pair_count",
        "correlation",
        "high_rank",
        "low_rank",
    )
