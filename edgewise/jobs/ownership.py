"""Jobs that traverse variable-length paths in the asset graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.algorithms.condensation import condensation_levels
from edgewise.algorithms.flows import disjoint_paths
from edgewise.operators.path_patterns import PathPattern, in_, out
from edgewise.operators.topology import (
    get_single_label_edges,
    get_vertex_keys,
    with_reachability,
)
from edgewise.sources.assets import load_asset_graph
from edgewise.sources.tables import Source

MONEY_TRAIL = out("OWNS").repeat().then(out("PAID") | in_("SENT_TO")).repeat()

_EDGES_CTE = """edges AS (
    SELECT edge_type, src_id AS src, dst_id AS dst FROM edges_after
    WHERE src_id IN (SELECT vertex_id FROM vertices_after)
      AND dst_id IN (SELECT vertex_id FROM vertices_after)
)"""


def typed_path_reach(
    spark: SparkSession,
    source: Source,
    label: str = "Flagged",
    path: PathPattern = MONEY_TRAIL,
) -> DataFrame:
    """Find all vertices reachable from the flagged vertices along a repeating path pattern.

    The default pattern repeats one or more outgoing ``OWNS`` edges followed by an outgoing ``PAID``
    or incoming ``SENT_TO`` edge. Ties for the nearest source are broken by the smallest key.
    """
    reachable = load_asset_graph(spark, source).V(labels=[label]).nearest_along(path)
    return reachable.project(vertex_id="key", hops="hops", source_id="origin.key")


TYPED_PATH_REACH_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, moves(here, was_owning, there, is_owning) AS (
    SELECT src, unnest([false, true]), dst, true FROM edges WHERE edge_type = 'OWNS'
    UNION ALL SELECT src, true, dst, false FROM edges WHERE edge_type = 'PAID'
    UNION ALL SELECT dst, true, src, false FROM edges WHERE edge_type = 'SENT_TO'
), reached(vertex_id, owning, hops, source_id) USING KEY (vertex_id, owning) AS (
    SELECT dst, true, 1, min(src) FROM edges JOIN vertices_after ON vertex_id = src
    WHERE edge_type = 'OWNS' AND list_contains(labels, 'Flagged') GROUP BY dst
    UNION ALL
    SELECT there, is_owning, min(hops) + 1, min(source_id)
    FROM reached JOIN moves ON here = vertex_id AND was_owning = owning
    ANTI JOIN recurring.reached seen ON seen.vertex_id = there AND seen.owning = is_owning
    GROUP BY there, is_owning
)
SELECT vertex_id, hops, source_id FROM reached WHERE NOT owning
"""


def pair_reachability(
    spark: SparkSession, source: Source, edge_types: Sequence[str] = ("OWNS",)
) -> DataFrame:
    """For each payer-payee pair, check whether either owns the other, directly or transitively.

    A vertex that pays itself owns itself only if it is part of an ownership cycle.
    """
    graph = load_asset_graph(spark, source)
    payments = (
        get_single_label_edges(graph, "PAID")
        .selectExpr("src payer_id", "dst payee_id")
        .distinct()
    )
    return with_reachability(
        graph, edge_types, payments, "payer_owns_payee", "payee_owns_payer"
    )


PAIR_REACHABILITY_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, owns AS (
    SELECT src AS holder, dst AS held FROM edges WHERE edge_type = 'OWNS'
    UNION SELECT holder, dst FROM owns JOIN edges ON src = held WHERE edge_type = 'OWNS'
)
SELECT DISTINCT src AS payer_id, dst AS payee_id,
       EXISTS (FROM owns WHERE holder = src AND held = dst) AS payer_owns_payee,
       EXISTS (FROM owns WHERE holder = dst AND held = src) AS payee_owns_payer
FROM edges WHERE edge_type = 'PAID'
"""


def dependency_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each vertex a topological level in the condensation graph.

    Each strongly connected component is one unit, identified by its smallest vertex id. Its level
    is the length of the longest path of components ending at it, so components on the same level
    can be processed in parallel.
    """
    graph = load_asset_graph(spark, source)
    levels = condensation_levels(
        get_vertex_keys(graph, "Vertex"), get_single_label_edges(graph)
    )
    return levels.toDF("vertex_id", "unit_id", "level")


DEPENDENCY_LEVELS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, leads AS (
    SELECT vertex_id AS origin, vertex_id AS goal FROM vertices_after
    UNION SELECT origin, dst FROM leads JOIN edges ON src = goal
), units AS (
    SELECT origin AS vertex_id, min(goal) AS unit_id
    FROM (FROM leads INTERSECT SELECT goal, origin FROM leads) GROUP BY origin
), arcs AS (
    SELECT a.unit_id AS earlier, b.unit_id AS later
    FROM edges JOIN units a ON a.vertex_id = src JOIN units b ON b.vertex_id = dst
    WHERE a.unit_id <> b.unit_id
), chains AS (
    SELECT unit_id, 0 AS steps FROM units
    UNION SELECT later, steps + 1 FROM chains JOIN arcs ON earlier = unit_id
)
SELECT vertex_id, unit_id, max(steps) AS level FROM units JOIN chains USING (unit_id) GROUP BY ALL
"""


def edge_disjoint_paths(
    spark: SparkSession,
    source: Source,
    start_label: str = "Flagged",
    end_label: str = "Depot",
) -> DataFrame:
    """Find a minimum edge cut between flagged vertices and depots, with one path per cut edge.

    The paths are edge-disjoint, which proves that no smaller cut exists. If there are several
    minimum cuts, the one closest to the flagged vertices is returned. A vertex with both labels is
    treated as flagged.
    """
    graph = load_asset_graph(spark, source)
    paths = disjoint_paths(
        get_single_label_edges(graph),
        get_vertex_keys(graph, start_label),
        get_vertex_keys(graph, end_label),
    )
    return paths.toDF("edge_id", "src_id", "dst_id", "route", "path_count")
