"""An asset graph stored as full versioned snapshots, with labels and edge types in columns."""

from __future__ import annotations

from pyspark.sql import SparkSession

from edgewise.graph import PropertyGraph
from edgewise.sources.mapping import EdgeSource, End, GraphMapping, VertexSource
from edgewise.sources.tables import Source, open_tables


def load_asset_graph(
    spark: SparkSession, source: Source, version: str = "after"
) -> PropertyGraph:
    """Load the graph from the tables ``vertices_<version>`` and ``edges_<version>``."""
    vertices = VertexSource(
        "Vertex",
        f"vertices_{version}",
        key="vertex_id",
        properties=["name", "tier", "balance", "score", "opened_at", "tags"],
        label_column="labels",
    )
    edges = EdgeSource(
        "EDGE",
        f"edges_{version}",
        End("Vertex", "src_id"),
        End("Vertex", "dst_id"),
        key="edge_id",
        properties=["amount", "note"],
        label_column="edge_type",
    )
    mapping = GraphMapping(f"assets_{version}", [vertices], [edges])
    return PropertyGraph(mapping, open_tables(spark, source))
