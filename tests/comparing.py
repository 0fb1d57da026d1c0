"""Helpers for comparing a job's output against its reference SQL definition."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stayledger.definitions import build_sql_definition
from stayledger.sources.schemas import SCHEMAS


def run_sql(sql: str, folder: object) -> pa.Table:
    """Run SQL in DuckDB over the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls first and naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.select(columns or table.column_names).columns
    ]

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in arrays), strict=True), key=sort_key
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal and in the same order, within floating-point tolerance."""
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, job: str, folder: object
) -> None:
    """Assert that `result` has the same columns and rows as the SQL for `job` run on `folder`."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(build_sql_definition(job), folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(rows(actual), rows(expected))
