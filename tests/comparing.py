"""Comparing a query's result with its statement in SQL."""

import math
import os

import duckdb
from pyspark.sql import DataFrame

from lanewise.sources.schemas import TABLE_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with a view of each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """The rows must agree as multisets; doubles may differ in their last digits."""

    def order(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def agree(a: object, b: object) -> bool:
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_doubles else a == b
        )

    for got, wanted in zip(
        sorted(actual, key=order), sorted(expected, key=order), strict=False
    ):
        assert all(
            map(agree, got, wanted)
        ), f"got {tuple(got)}, expected {tuple(wanted)}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> int:
    """The result must have the statement's columns and rows. Returns the number of rows."""
    expected = connect(folder).sql(sql)
    assert result.columns == expected.columns
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
