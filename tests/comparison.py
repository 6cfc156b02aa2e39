"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedhouse.sources.inputs import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query, comparing doubles with a tolerance."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (column[0], _SPARK_TYPES[str(column[1])]) for column in cursor.description
        ]
        expected = cursor.fetchall()
    assert df.dtypes == expected_dtypes

    actual = [tuple(row) for row in df.collect()]
    assert Counter(map(_non_float_values, actual)) == Counter(
        map(_non_float_values, expected)
    )
    if any(dtype == "double" for _, dtype in expected_dtypes):
        assert _float_values(actual) == pytest.approx(_float_values(expected), rel=1e-9)


def _non_float_values(row: tuple) -> tuple:
    return tuple(value for value in row if not isinstance(value, float))


def _float_values(rows: list[tuple]) -> list[float]:
    sorted_rows = sorted(rows, key=lambda row: repr(_non_float_values(row)))
    return [value for row in sorted_rows for value in row if isinstance(value, float)]
