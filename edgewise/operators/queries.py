"""Run graph queries and wrap their output in a result or error envelope."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from edgewise.functions.values import to_json_safe
from edgewise.graph import PropertyGraph
from edgewise.operators.traversal import EdgeTraversal, Traversal, VertexTraversal
from edgewise.plans.scratch import write_with_metrics
from edgewise.sources.store import StoreTransaction, Output, Store
from edgewise.sources.tables import create_local_df

Query = str | Callable[..., DataFrame | Traversal]

_METADATA_TYPES = {
    "execution_time": "bigint",
    "row_count": "bigint",
    "error": "string",
    "error_type": "string",
}


@dataclass(frozen=True)
class QueryResult:
    """A query's rows, read back from the JSON output, and its metadata.

    The metadata contains ``execution_time`` in milliseconds and ``row_count``. On failure,
    ``data`` is empty and the metadata also contains ``error`` and ``error_type``.
    """

    data: DataFrame
    metadata: dict[str, Any]

    @property
    def ok(self) -> bool:
        return "error" not in self.metadata


def run_query(
    graph: PropertyGraph,
    query: Query,
    parameters: Mapping[str, Any] | None = None,
    output: Output = None,
) -> QueryResult:
    """Run a query and write the JSON tables ``data`` and ``metadata``.

    The query is either a function that takes the graph and parameters and returns a DataFrame or
    traversal, or SQL over the graph's views with ``:name`` parameters. Query errors are recorded in
    the metadata rather than raised. Executors count rows as they write them, so results can be
    arbitrarily large.
    """
    with Store(graph.spark, output).commit() as txn:
        start_time = time.monotonic()
        try:
            data, run_info = _write_results(
                txn, _query_to_dataframe(graph, query, parameters or {})
            )
        except Exception as error:
            data, run_info = _write_results(
                txn, create_local_df(graph.spark, [], "value string")
            )
            run_info |= {
                "error": format_error_message(error),
                "error_type": error_type(error),
            }
        metadata = {
            "execution_time": int((time.monotonic() - start_time) * 1000),
            **run_info,
        }
        schema = ", ".join(f"{name} {_METADATA_TYPES[name]}" for name in metadata)
        txn.replace(
            "metadata",
            create_local_df(graph.spark, [metadata.values()], schema),
            "json",
        )
    return QueryResult(data, metadata)


def format_error_message(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    message = (
        _get_root_cause(error).toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or error_type(error)


def error_type(error: Exception) -> str:
    """Return Spark's error condition (e.g. ``PATH_NOT_FOUND``), or the exception class name."""
    if isinstance(error, Py4JJavaError):
        return _get_root_cause(error).getClass().getSimpleName()
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__


def _get_root_cause(error: Py4JJavaError) -> Any:
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause


def _query_to_dataframe(
    graph: PropertyGraph, query: Query, parameters: Mapping[str, Any]
) -> DataFrame:
    if isinstance(query, str):
        return graph.sql(query, parameters)
    result = query(graph, **parameters)
    if isinstance(result, VertexTraversal | EdgeTraversal):
        return result.elements()
    return result.rows if isinstance(result, Traversal) else result


def _write_results(
    txn: StoreTransaction, df: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    # Select columns by position, leaving the writer to reject duplicate column names.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    json_safe_df = positional_df.select(
        *(to_json_safe(col(f.name), f.dataType) for f in positional_df.schema)
    )
    write = partial(txn.replace, "data", file_format="json")
    return write_with_metrics(
        json_safe_df.toDF(*df.columns), write, {"row_count": "count(1)"}
    )
