"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ovenroute.queries import expected_sql
from ovenroute.sources.schemas import SOURCE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def nulls_first(values) -> tuple:
    return tuple((value is not None, value) for value in values)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=nulls_first)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=nulls_first)
    expected = sorted(expected, key=nulls_first)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> list:
    """Assert that ``df`` matches the reference query's schema and rows, and return the rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql(query_name))
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, duckdb_types)
        ]
        actual_df = df.drop("reject_reason")
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
        rows = actual_df.collect()
        assert_same_rows(list(map(tuple, rows)), expected.fetchall())
    return rows
