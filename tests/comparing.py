"""Helpers for comparing DataFrames with SQL specs and with each other, as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.sql_specs import sql_spec


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def spec_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql(sql_spec(name), data_dir).to_pylist()


def assert_matches_spec(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the SQL spec's output."""
    actual = result.toArrow()
    expected = run_sql(sql_spec(name), data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates.

    NaN equals NaN, and floats are compared with a tolerance because summation order can vary.
    """
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_exact_equals, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _exact_equals(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else f"{value!s}"
        for value in row
    ]
