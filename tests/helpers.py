"""Helpers for comparing results as multisets of plain Python values."""

import json
import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id


def plain(value):
    """Convert rows, structs and lists to nested tuples, and NaN to a comparable sentinel."""
    if isinstance(value, dict):
        return plain(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, with a tolerance for floating-point columns."""

    def sort_key(row):
        return repr(
            [f"{value:.6e}" if isinstance(value, float) else value for value in row]
        )

    if hasattr(actual, "collect"):
        actual = actual.collect()
    actual, expected = (
        sorted(map(plain, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert actual_row == tuple(approx_row)
    assert len(actual) == len(expected)


def column(result):
    """Return the sorted values of a single-column DataFrame or traversal."""
    return sorted(row[0] for row in getattr(result, "rows", result).collect())


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def physical_plan(df):
    """Return a DataFrame's formatted physical plan, as printed by ``explain``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def read_json_lines(store, table):
    """Read the records of a JSON Lines table without Spark."""
    files = (
        file
        for directory in store.paths(table)
        for file in Path(directory).rglob("part-*")
    )
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


def collect_operator_row_counts(df):
    """Execute a DataFrame and return the name and output row count of each physical operator.

    The DataFrame must have been created with adaptive query execution (AQE) disabled.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        operator = stack.pop()
        children = operator.children()
        metric = operator.metrics().get("numOutputRows")
        stack += map(children.apply, range(children.size()))
        if metric.isDefined():
            counts.append((operator.nodeName().strip(), metric.get().value()))
    return counts
