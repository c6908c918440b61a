"""Test helpers for comparing results and running reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from sectorwise.sources.tables import SCHEMAS

# Disable AQE partition coalescing so that small test inputs still span multiple partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def connect_duckdb(data_dir: str, **overrides: DataFrame) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view per table, backed by Parquet or an override DataFrame."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if table in overrides:
            connection.register(table, overrides[table].toArrow())
        else:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
    return connection


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert (
        actual.columns == expected.columns
    ), f"\n got    {actual.columns}\n wanted {expected.columns}"
    assert_same_rows(actual, expected.fetchall())
