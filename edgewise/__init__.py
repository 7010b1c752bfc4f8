"""Property-graph queries and analytics over ordinary tables, on Apache Spark."""

from edgewise.graph import PropertyGraph
from edgewise.operators.motifs import Motif
from edgewise.operators.path_patterns import PathPattern, both, in_, out
from edgewise.operators.queries import QueryResult, run_query
from edgewise.session import build_session
from edgewise.sources.mapping import (
    EdgeSource,
    End,
    GraphMapping,
    MappingError,
    VertexSource,
)
from edgewise.sources.store import Store
from edgewise.sources.tables import Database, Folder, Tables

__all__ = [
    "Database",
    "EdgeSource",
    "End",
    "Folder",
    "GraphMapping",
    "MappingError",
    "Motif",
    "PathPattern",
    "PropertyGraph",
    "QueryResult",
    "Store",
    "Tables",
    "VertexSource",
    "both",
    "build_session",
    "in_",
    "out",
    "run_query",
]
