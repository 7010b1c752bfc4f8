"""DataFrame and SQL helpers for building query plans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a table, this is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def quoted(name: str) -> str:
    """Quote a column or view name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Encode a string as a SQL expression that is independent of the session's escape settings."""
    return f"string(X'{text.encode().hex()}')"
