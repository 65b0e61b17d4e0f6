"""Helpers for order-insensitive table comparison with a floating-point tolerance."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.tables import SCHEMAS, get_table_path

TOLERANCE = 2e-9


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_large_tables(spark: SparkSession):
    """Temporarily disable automatic broadcast joins and AQE partition coalescing."""
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **no_coalesce}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def records(table) -> list[dict]:
    """Collect a Spark, Arrow or DuckDB table as a list of dicts."""
    if isinstance(table, list):
        return table
    return (
        table.toArrow() if isinstance(table, DataFrame) else pa.table(table)
    ).to_pylist()


def index_by_key(table, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that each key is unique."""
    rows = records(table)
    indexed = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{keys} repeats"
    return indexed


def close(actual, expected, tolerance: float = TOLERANCE) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two tables contain the same rows, ignoring row order.

    ``expected`` may be a table, a list of dicts, or a list of tuples in column order.
    """
    actual_rows, expected_rows = records(actual), records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    if not actual_rows:
        return
    columns = list(actual_rows[0])
    expected_rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in expected_rows
    ]
    assert sorted(columns) == sorted(expected_rows[0])
    float_cols = [
        name
        for name in columns
        if any(isinstance(row[name], float) for row in actual_rows)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [str(row[name]) for name in columns if name not in float_cols]
        return exact_values, [
            math.inf if row[name] is None else round(row[name], 7)
            for name in float_cols
        ]

    for left, right in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        mismatched = [
            name for name in columns if not close(left[name], right[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{left}\n{right}"
