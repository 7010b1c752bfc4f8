"""Find chains of degree-2 vertices in a logarithmic number of passes.

Algorithms that need one superstep per hop contract each chain to a single vertex, which avoids a
pass over the whole graph for every edge of a long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.algorithms.hierarchy import find_roots
from edgewise.plans.network import gather
from edgewise.plans.scratch import stage


def find_directed_chains(arcs: DataFrame) -> DataFrame:
    """Map each ``id`` with in-degree and out-degree 1 to the last vertex of its chain (``run``).

    ``run`` is null for a cycle consisting only of such vertices.
    """
    endpoints = arcs.selectExpr("stack(2, src, dst, dst, NULL) AS (id, next)")
    degrees = gather(endpoints, ends="count(1)", outs="count(next)", next="max(next)")
    chain_vertices = stage(degrees.where("ends = 2 AND outs = 1").select("id", "next"))
    parent_links = chain_vertices.join(
        chain_vertices.selectExpr("id AS next", "id AS parent"), "next", "left"
    )
    return stage(find_roots(parent_links).selectExpr("id", "root AS run"))


def find_undirected_chains(arcs: DataFrame) -> DataFrame:
    """Map each ``id`` of degree 2 to the smaller endpoint of its chain (``run``).

    A vertex is considered if ``arcs`` includes its arcs to all of its neighbours. ``run`` is null
    for a cycle consisting only of degree-2 vertices.
    """
    adjacency = arcs.withColumnRenamed("src", "id")
    degrees = gather(adjacency, degree="count(1)", low="min(dst)", high="max(dst)")
    traversals = stage(
        degrees.where("degree = 2").selectExpr(
            "id", "stack(2, low, high, high, low) (back, next)"
        )
    )

    def build_arc_key(src_col: str, dst_col: str) -> str:
        return f"struct({src_col} AS vertex, {dst_col} AS heading)"

    outgoing = traversals.selectExpr(f"{build_arc_key('id', 'next')} AS id")
    successors = traversals.selectExpr(
        f"{build_arc_key('back', 'id')} AS entry",
        f"{build_arc_key('id', 'next')} AS parent",
    )
    endpoints = find_roots(
        outgoing.join(successors.withColumnRenamed("entry", "id"), "id", "left")
    )
    return stage(
        gather(endpoints.selectExpr("root", "id.vertex AS id"), run="min(root.vertex)")
    )
