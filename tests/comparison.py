"""Helpers for comparing a job's result with its reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from filmloom.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    """Recursively convert structs, lists and rows to tuples."""
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            f"{v + 0.0:.6g}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(map(_normalize_value, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` has the columns and rows `sql` produces, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        assert result.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_same_rows(result.collect(), expected)
    return len(expected)
