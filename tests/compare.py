"""Helpers for comparing query results with DuckDB's and with each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetblend.sources.schemas import TABLES

Rows = DataFrame | pa.Table | list[dict]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_records(rows: Rows) -> list[dict]:
    """Convert rows to dicts. Timestamps are timezone-aware, so the system time zone does not matter."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def index_by(rows: Rows, *key: str) -> dict:
    """Index rows by ``key``, which must be unique."""
    rows = to_records(rows)
    rows_by_key = {
        (row[key[0]] if len(key) == 1 else tuple(row[name] for name in key)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: Rows, expected: Rows, tolerances: Mapping[str, float] | None = None
) -> None:
    """Assert that rows match in any order. Doubles must agree to nine digits or within their column's absolute tolerance."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name], (tolerances or {}).get(name, 1e-7)
            ), f"{name}: {actual_row} != {expected_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: dict) -> tuple:
    exact_values, float_values = [], []
    for name in sorted(row):
        for value in row[name] if isinstance(row[name], list) else [row[name]]:
            if isinstance(value, float):
                float_values.append(f"{value + 0.0:.6g}")
            else:
                exact_values.append(
                    str(value.timestamp() if hasattr(value, "timestamp") else value)
                )
    return exact_values, float_values
