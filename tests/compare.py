"""Helpers for comparing Spark results with DuckDB results or pure-Python reference rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from tidemark.schemas import INPUT_TABLES


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table present in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    return pa.table(connection.sql(statement))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats are compared within `tolerance`."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        is_equal = row == expected_row or all(
            _values_equal(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert is_equal, f"\n found {row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected), tolerance)
