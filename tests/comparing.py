"""Helpers for comparing Spark results with DuckDB results and hand-written rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from threadmood.schemas import TABLES

TOLERANCE = 1e-9


def _plain(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(_plain, column.to_pylist()) for column in table.columns)))


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column in row order."""
    return [value for (value,) in collect_rows(df.select(column_name))]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats within ``TOLERANCE``."""
    actual, expected = (
        _sort_rows(
            collect_rows(data) if isinstance(data, DataFrame | pa.Table) else data
        )
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=TOLERANCE, abs=TOLERANCE, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def _kinds(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(actual: pa.Table, data_dir: Path | str, query: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as a DuckDB query's result."""
    expected = run_sql(data_dir, query)
    assert _kinds(actual) == _kinds(
        expected
    ), f"{_kinds(actual)} instead of {_kinds(expected)}"
    assert_same_rows(actual, expected)
