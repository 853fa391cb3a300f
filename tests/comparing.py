"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def plain(value):
    """Recursively convert Rows, lists and dict values to tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(plain, df.collect()), key=_order)


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = (
        collect_sorted_rows(actual)
        if hasattr(actual, "collect")
        else sorted(map(plain, actual), key=_order)
    )
    expected = sorted(map(plain, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df, connection, query):
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    expected = connection.sql(query)
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())


def read_table_rows(folder, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def _order(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_equal(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
