"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[Sequence]


def collect_rows(table: Rows) -> list[tuple]:
    """Collect rows as tuples, in order. Instants are timezone-aware regardless of the system zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return [tuple(row) for row in table]


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB, with one view per table in ``data_dir``, and return its rows."""
    return collect_rows(_run_sql(data_dir, sql))


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    )[:5]


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names and rows match the result of a DuckDB query."""
    expected = _run_sql(data_dir, sql)
    assert actual.schema.names == expected.column_names
    assert_rows(actual, expected)


def _run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [round(value, 5) for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, rounded_floats
