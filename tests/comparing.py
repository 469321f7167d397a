"""Helpers for order-insensitive comparison of results with DuckDB output or expected rows."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedworks.jobs.extract import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables of an extract."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dicts, with naive UTC timestamps and NaN as "NaN" so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: plain(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sort_rows(tuple(record.values()) for record in records(result))


def sort_rows(tuples) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (cell is not None, "" if isinstance(cell, float) else str(cell))
            for cell in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that ``result`` has exactly the ``expected`` tuples, with a 1e-9 float tolerance."""
    actual_rows = rows(result)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(actual, rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
