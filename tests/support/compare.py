"""Helpers for comparing query results with DuckDB's results on the same files."""

from pathlib import Path

import duckdb
import pytest


def run_sql(sql, data_dir):
    """Run SQL in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a rounding tolerance for floating-point columns only."""
    expected_approx = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(actual) == expected_approx
