"""Helpers for comparing Spark results with DuckDB results on the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from txnrisk.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.values()), list(right.values()))
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. The integer and string columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    key_columns = [
        field.name
        for field in actual.schema
        if pa.types.is_integer(field.type) or pa.types.is_string(field.type)
    ]
    actual_rows, expected_rows = (
        table.sort_by([(name, "ascending") for name in key_columns]).to_pylist()
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in row {[actual_row[name] for name in key_columns[:3]]}"
