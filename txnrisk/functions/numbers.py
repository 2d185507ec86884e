"""Finiteness checks, safe division and seeded pseudo-random values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    forall,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def sql_double(value: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)"


def is_finite(value: Column | str) -> Column:
    """Check finiteness: false for infinities and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(value) < INFINITY


def all_finite(column_names: Iterable[str]) -> Column:
    """Check that all given columns are finite. Returns null if some are null and the rest are finite."""
    return expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in column_names))


def only_finite(values: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers. Never returns null."""
    return coalesce(forall(values, is_finite), lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale linearly so ``min_value`` maps to 0 and ``max_value`` to 1. Returns 0 if the bounds are equal."""
    # Halving is exact and prevents overflow when the bounds are huge and have opposite signs.
    return when(
        value.isNotNull(),
        ratio_or_zero(value / 2 - min_value / 2, max_value / 2 - min_value / 2),
    )


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the seed, salt and keys.

    The result is stable across task retries and changes in row order. The hash is one-to-one
    on a single 64-bit key, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(1 << 53)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
