"""Streaming ingestion of links into an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from edgewise.graph import PropertyGraph
from edgewise.plans.broadcast import is_auto_broadcast
from edgewise.plans.frames import quoted
from edgewise.plans.skew import SaltedKeys, with_half_size_partitions
from edgewise.sources.mapping import EdgeSource
from edgewise.sources.store import StoreTransaction, Store
from edgewise.streaming.batches import filter_new_rows

_REJECTION_REASON_SQL = "CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end' WHEN _dangling THEN 'dangling' END"


def ingest_edges(
    graph: PropertyGraph, source: EdgeSource, draft: StoreTransaction, batch: DataFrame
) -> None:
    """Append new source rows to ``edges``, or to ``quarantine`` with a ``reason`` if invalid."""
    hubs = graph.hubs_in(batch, source)
    batch = _repartition_by_start_vertex(graph, source, batch, hubs)
    keyed_df = batch.withColumn("key", col(source.key))
    new_rows = filter_new_rows(draft, ["edges", "quarantine"], keyed_df, "key")
    edges = new_rows.selectExpr(*graph.projection(source))
    flagged_df = graph.reprojected(
        graph.with_dangling(edges, source, hubs), source, "_dangling"
    )
    validated_df = flagged_df.selectExpr(
        *edges.columns, f"{_REJECTION_REASON_SQL} AS reason"
    )
    tables = {"edges": edges.columns, "quarantine": validated_df.columns}
    destination = expr("if(reason IS NULL, 'edges', 'quarantine')")
    draft.split(
        with_half_size_partitions(validated_df), destination, tables, append=True
    )


def read_outcomes(store: Store) -> DataFrame:
    """Return all processed rows, with ``outcome`` set to 'stored' or the rejection reason."""
    stored_df = store.read("edges").withColumn("outcome", lit("stored"))
    return stored_df.unionByName(
        store.read("quarantine").withColumnRenamed("reason", "outcome")
    )


def _repartition_by_start_vertex(
    graph: PropertyGraph, source: EdgeSource, df: DataFrame, hubs: SaltedKeys
) -> DataFrame:
    """Repartition rows for the join with their start vertices, unless it is a broadcast join.

    Duplicates share a start vertex, so deduplication then needs no additional shuffle.
    """
    if is_auto_broadcast(graph.vertices(source.start.label).select("key")):
        return df
    key, start, end = map(quoted, (source.key, source.start.column, source.end.column))
    return hubs.partition(df, start, by=[key, start, end])
