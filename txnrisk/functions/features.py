"""Features derived from transaction time and amount, and row validation predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, log1p, pmod, rint

from txnrisk.columns import LABEL_COLUMN, RAW_COLUMNS
from txnrisk.functions.numbers import all_finite

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _floor(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a 64-bit integer, which overflows on huge values."""
    return rint(value) - (rint(value) > value).cast("double")


def hour_of(seconds: Column) -> Column:
    """Return whole hours since recording began, modulo 24. This is an offset from 0 to 23, not a clock hour."""
    # Adding zero normalizes the -0.0 produced by a negative whole day to 0.0.
    return pmod(_floor(seconds / SECONDS_PER_HOUR), 24.0) + 0.0


def day_of(seconds: Column) -> Column:
    """Return whole days since recording began, negative for earlier times."""
    return _floor(seconds / SECONDS_PER_DAY)


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount) to reduce right skew, or null for amounts at or below -1."""
    return log1p(amount)


def is_complete() -> Column:
    """Check that all 30 raw values are present and finite, so the transaction can be scored."""
    return all_finite(RAW_COLUMNS)


def is_incomplete() -> Column:
    """Check whether any raw value is null or non-finite."""
    return ~is_complete().eqNullSafe(True)


def is_labelled(label_col: str = LABEL_COLUMN) -> Column:
    """Check whether a row is labelled as fraud (1) or legitimate (0). Never returns null."""
    return col(label_col).isNotNull() & col(label_col).isin(0, 1)


def assemble_vector(input_cols: Sequence[str]) -> Column:
    """Combine the given numeric columns into an array of doubles."""
    return expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in input_cols))
    )


def vector_to_columns(vector_col: str, output_cols: Sequence[str]) -> list[Column]:
    """Expand an array column into one named column per element."""
    return [
        expr(f"`{vector_col}`[{index}] AS `{name}`")
        for index, name in enumerate(output_cols)
    ]
