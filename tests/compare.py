"""Helpers for order-independent comparison of query results."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from firmroll import plain_sql
from tests.tables import SCHEMAS

STATEMENTS = plain_sql.load_statements()


def collect_rows(result):
    """Collect a DataFrame as a list of dicts, or convert any other iterable to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_values(result, *columns):
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_sort_key,
    )
    return selected if len(columns) > 1 else [value for (value,) in selected]


def run_duckdb_query(tables_dir, sql):
    """Run a DuckDB query against the input tables and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(tables_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates (float rel. tolerance: 1e-9)."""
    actual, expected = (
        sorted(
            collect_rows(rows),
            key=lambda row: _sort_key(row[name] for name in sorted(row)),
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def assert_matches_sql(result, job, tables_dir):
    """Assert that the result matches the output of the job's reference SQL query."""
    assert_same_rows(result, run_duckdb_query(tables_dir, STATEMENTS[job]))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(values):
    # Compare floats last so that rounding errors do not affect the sort order.
    values = list(values)
    exact_keys = [
        () if value is None or isinstance(value, float) else (value,)
        for value in values
    ]
    return exact_keys, [f"{value:.6e}" for value in values if isinstance(value, float)]
