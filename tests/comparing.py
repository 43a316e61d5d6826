"""Assertions that compare Spark results with DuckDB queries over the same Parquet tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's column names, types, column order and rows."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    duckdb_dtypes = (
        (name, dtype.lower())
        for name, dtype, *_ in connection.sql("DESCRIBE expected").fetchall()
    )
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert actual_df.dtypes == expected_dtypes, (
        set(actual_df.dtypes) ^ set(expected_dtypes) or "column order"
    )
    assert_same_rows(actual_df.collect(), connection.sql("FROM expected").fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Only doubles get a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    doubles = [value for value in row if isinstance(value, float)]
    return (
        "\0".join(str(value) for value in row if not isinstance(value, float)),
        doubles,
    )


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
