"""Helpers for comparing results with each other and with their SQL definitions."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from peerlake.definitions import definition
from peerlake.schema import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_rows(df))


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding error."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=non_float_key)
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=non_float_key
    )
    message = (
        f"{len(extra)} surplus: {extra[:4]}, {len(missing)} lacking: {missing[:4]}"
    )
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing):
        approx_row = [
            pytest.approx(v, rel=1e-10) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, message


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the SQL definition ``name``."""
    with connect_duckdb(data_dir) as connection:
        columns = connection.sql(f"DESCRIBE {definition(name)}").fetchall()
        expected = connection.sql(definition(name)).fetchall()
    assert result_df.dtypes == [
        (column, SPARK_TYPES[dtype]) for column, dtype, *_ in columns
    ]
    assert_same_rows(collect_rows(result_df), expected)
