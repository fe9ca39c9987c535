"""Helpers for comparing results with each other and with the jobs' reference SQL."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from webvane.plain_sql import with_shared_ctes
from webvane.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{files}', hive_types_autocast = false)"
        )
    return connection


def query_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last to limit the effect of rounding errors."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
