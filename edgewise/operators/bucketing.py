"""Write a bucketed copy of a graph, optimised for repeated queries."""

from __future__ import annotations

from dataclasses import replace

from edgewise.graph import PropertyGraph
from edgewise.plans.frames import quoted
from edgewise.sources.mapping import ElementSource, End, GraphMapping
from edgewise.sources.tables import Database


def write_bucketed(graph: PropertyGraph, database: str, buckets: int) -> PropertyGraph:
    """Copy each source to a new table in the database, and return a graph backed by those tables.

    Vertices are bucketed by key and edges by source vertex key, so joining vertices to their
    outgoing edges needs no shuffle, and a lookup reads one bucket. That join runs one task per
    bucket and is sensitive to skew: avoid bucketing if a large share of edges start at one vertex.
    """
    mapping = build_bucketed_mapping(graph.mapping)
    for source, target in zip(graph.mapping.sources, mapping.sources):
        bucket_col = "key" if source.kind == "vertex" else "src"
        df = graph.frame(source).select(*map(quoted, target.columns))
        # Rebalancing by bucket writes few files per bucket but splits large buckets across tasks.
        df = df.selectExpr("*", f"pmod(hash({bucket_col}), {buckets}) AS _bucket")
        writer = df.hint("rebalance", "_bucket").drop("_bucket").write
        writer.bucketBy(buckets, bucket_col).sortBy(bucket_col).saveAsTable(
            f"{database}.{target.table}"
        )
    return PropertyGraph(mapping, Database(graph.spark, database))


def build_bucketed_mapping(mapping: GraphMapping) -> GraphMapping:
    """Return the mapping that a later session needs to read the output of ``write_bucketed``."""

    def to_bucketed_source(source: ElementSource, **overrides: object) -> ElementSource:
        table = (
            f"{mapping.name}_{source.id_prefix.rstrip(':').replace(':', '_')}".lower()
        )
        common_fields = {
            "key": source.key and "key",
            "properties": list(source.properties),
            "where": None,
        }
        return replace(source, table=table, **common_fields, **overrides)

    vertices = [
        to_bucketed_source(source, distinct=False) for source in mapping.vertices
    ]
    edges = [
        to_bucketed_source(
            source,
            start=End(source.start.label, "src"),
            end=End(source.end.label, "dst"),
        )
        for source in mapping.edges
    ]
    return replace(mapping, vertices=vertices, edges=edges)
