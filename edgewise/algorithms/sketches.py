"""Approximations using mergeable sketches, where an exact result would need a large shuffle."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    hll_union,
    lit,
    percentile_approx,
    when,
)

from edgewise.plans.network import (
    PregelGraph,
    outer_join_by_id,
    to_bidirectional_arcs,
    gather,
    network_of,
)
from edgewise.plans.scratch import save
from edgewise.sources.tables import create_local_df

# HyperLogLog's standard error is 1.04 / sqrt(2^bits): 0.8% for global counts, 4.6% per vertex.
_COUNT_BITS = 14
_REACH_BITS = 9
_NEIGHBOURHOOD = (
    f"hll_union(hll_sketch_agg(dst, {_REACH_BITS}), hll_sketch_agg(id, {_REACH_BITS}))"
)

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000

# Tracking this many items keeps a frequent item's count error below 0.03% of the row count.
_TRACKED_ITEMS = 10_000


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` for the ``value`` column."""
    # Hash the values first, because the sketch supports few types and ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(value), {_COUNT_BITS})"
    return df.where("value IS NOT NULL").selectExpr(
        "count(1) AS value_count",
        f"least(hll_sketch_estimate({sketch}), count(1)) AS distinct_estimate",
    )


def estimate_degree_quantiles(edges: DataFrame, per_mille: list[int]) -> DataFrame:
    """Return a ``degree_estimate`` per ``direction`` and quantile, excluding zero degrees."""
    endpoints = edges.selectExpr("stack(2, true, src, false, dst) AS (leaving, id)")
    quantiles = [value / 1000 for value in per_mille]
    return (
        endpoints.groupBy("leaving", "id")
        .count()
        .groupBy("leaving")
        .agg(
            F.count("*").alias("vertices"),
            F.max("count").alias("max_degree"),
            percentile_approx("count", quantiles, _QUANTILE_ACCURACY).alias(
                "degree_estimate"
            ),
        )
        .withColumn("per_mille", lit(per_mille))
        .selectExpr(
            "if(leaving, 'out', 'in') AS direction",
            "vertices",
            "max_degree",
            "inline(arrays_zip(per_mille, degree_estimate))",
        )
    )


def estimate_top_receivers(edges: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` ids by in-degree, with ``count_estimate`` and ``total_edges``.

    A frequent-items sketch finds them in one scan without shuffling by id. It reports only ids
    above its error threshold, so this falls back to exact counts if it returns too few.
    """
    top_k_sql = f"approx_top_k(dst, {count}, {_TRACKED_ITEMS})"
    top_items, total_edges = edges.selectExpr(top_k_sql, "count(1)").first()
    if len(top_items) < count:
        top_items = (
            edges.groupBy("dst").count().orderBy(desc("count"), "dst").take(count)
        )
    ranked = sorted(top_items, key=lambda entry: (-entry[1], entry[0]))
    return create_local_df(
        edges.sparkSession,
        [(rank, *entry, total_edges) for rank, entry in enumerate(ranked, start=1)],
        "place int, id bigint, count_estimate bigint, total_edges bigint",
    )


def estimate_reach(pairs: DataFrame, hops: int) -> DataFrame:
    """Estimate each non-isolated ``id``'s ``reach``: vertex counts within 1 to ``hops`` hops.

    The one-hop count is exact. For later hops, each vertex keeps a sketch of its reachable set and
    merges in its neighbours' sketches once per hop (Boldi, Rosa and Vigna, 2011).
    """
    with network_of(to_bidirectional_arcs(pairs)) as graph:
        if not graph.has_hubs:
            return _propagate_reach_sketches(graph, hops)
        degrees = graph.advance(
            graph.out_totals(n="count(1)"), hub="max(struct(n, id)).id"
        )
        is_hub = col("id") == lit(degrees.metrics["hub"])
        arcs = save(
            _with_hub_distances(graph, degrees.rows, is_hub, hops), arcs="count(1)"
        )
    with closing(PregelGraph(arcs.rows, arcs.metrics["arcs"])) as graph:
        reach = _estimate_reach_via_hub(graph, is_hub, hops)
    arcs.release()
    return reach


def _propagate_reach_sketches(graph: PregelGraph, hops: int) -> DataFrame:
    initial_state = graph.out_totals(reach="array(count(1) + 1)", sketch=_NEIGHBOURHOOD)
    state = graph.advance(initial_state).rows
    for _ in range(hops - 1):
        messages = (
            graph.send(state).select("id", "sketch").union(state.select("id", "sketch"))
        )
        state = graph.advance(
            _append_reach_estimate(_merge_sketches(state, messages))
        ).rows
    return state.select("id", "reach")


def _merge_sketches(state: DataFrame, heard: DataFrame) -> DataFrame:
    return outer_join_by_id(
        state.drop("sketch"), gather(heard, sketch="hll_union_agg(sketch)")
    )


def _append_reach_estimate(state: DataFrame) -> DataFrame:
    reach_sql = (
        "array_append(reach, greatest(array_max(reach), hll_sketch_estimate(sketch)))"
    )
    return state.withColumn("reach", expr(reach_sql))


def _with_hub_distances(
    graph: PregelGraph, vertices: DataFrame, is_hub: Column, hops: int
) -> DataFrame:
    """Return the arcs plus a self-loop per vertex, with the ``distance`` from the hub to ``dst``.

    Distances are clamped to [1, ``hops``], so the hub gets 1 and more distant vertices ``hops``.
    """
    state = vertices.select("id", when(is_hub, 0).otherwise(hops).alias("distance"))
    for hop in range(hops - 1):
        reached = gather(
            graph.send(state.where(f"distance = {hop}")), found="min(distance) + 1"
        )
        relaxed = outer_join_by_id(state, reached).selectExpr(
            "id", "least(distance, found) AS distance"
        )
        state = graph.advance(relaxed).rows
    state = state.selectExpr("id", "greatest(distance, 1) AS distance")
    arcs = graph.send(state).selectExpr("id AS src", "src AS dst", "distance")
    return arcs.union(state.selectExpr("id AS src", "id AS dst", "distance"))


def _estimate_reach_via_hub(graph: PregelGraph, is_hub: Column, hops: int) -> DataFrame:
    """Estimate reach, reusing the hub's sketches to avoid redundant messages.

    Within h hops, a vertex at distance d from the hub reaches everything the hub does in h - d.
    Each vertex merges that hub sketch directly and receives only the sketches that add to it.
    """
    initial_state = graph.out_totals(
        reach="array(count(1))",
        sketch=_NEIGHBOURHOOD,
        own="max(if(dst = id, distance, 0))",
        farthest="max(distance)",
    )
    state = graph.advance(initial_state).rows
    hub_sketches = []
    for hop in range(2, hops + 1):
        hll = lit(state.where(is_hub).collect()[0].sketch)
        hub_sketches.append(hll_union(hll, hll))
        by_distance = {
            hop - radius: hll for radius, hll in enumerate(hub_sketches, start=1)
        }
        # The sketch is redundant up to this distance. Use a generator to evaluate it only once.
        cutoffs = (
            when(hll_union(hll, "sketch") == hll, d) for d, hll in by_distance.items()
        )
        covered = explode(array(coalesce(*cutoffs, lit(0)))).alias("covered")
        senders = state.select("id", "sketch", "farthest", covered).where(
            "farthest > covered"
        )
        merged = _merge_sketches(state, graph.send(senders).where("distance > covered"))
        hub_sketch = coalesce(
            *(when(col("own") == d, hll) for d, hll in by_distance.items())
        )
        sketch = coalesce(hll_union("sketch", hub_sketch), "sketch", hub_sketch)
        updated = _append_reach_estimate(merged.withColumn("sketch", sketch))
        state = graph.advance(updated if hop < hops else updated.drop("sketch")).rows
    return state.select("id", "reach")
