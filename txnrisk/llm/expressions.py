"""Building blocks for column expressions over the arrays of one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in log n doubling steps; appending one by one would be quadratic."""

    def double(totals: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda own, at: when(
                at >= reach, combine(totals[at - reach], own)
            ).otherwise(own),
        )

    def scan(start: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(start) + 1).cast("int")), start, double
        )

    return let(values, scan)
