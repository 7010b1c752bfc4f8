"""Temporal operators for timestamped edges and events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from edgewise.functions.times import bucket, duration_to_micros, to_micros
from edgewise.operators.changes import ChangeFeed
from edgewise.plans.ordering import NextValue, with_ordered_scans
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join

_CELL_KEYS = ["src", "dst", "period"]


def link_consecutive_events(
    events: DataFrame, entity_col: str, event_col: str, time_col: str
) -> DataFrame:
    """Build a ``from_event`` -> ``to_event`` edge between consecutive events of each entity.

    Duplicate events use their earliest timestamp, and ties are broken by event key.
    """
    valid_events = events.dropna(subset=[entity_col, time_col])
    deduped = valid_events.groupBy(entity_col, event_col).agg(
        F.min(to_micros(time_col)).alias("at")
    )
    next_event = NextValue(f"struct({event_col}, at)")
    linked = with_ordered_scans(
        deduped,
        [entity_col],
        ["at", event_col],
        sized_like=valid_events,
        following=next_event,
    )
    return linked.where("following IS NOT NULL").selectExpr(
        entity_col,
        f"{event_col} AS from_event",
        f"following.{event_col} AS to_event",
        "following.at - at AS gap_micros",
    )


def join_endpoints_as_of(
    edges: DataFrame, feed: ChangeFeed, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each edge ``key`` with the values of its endpoints as of ``created_at``.

    Edges are dropped unless both endpoints existed at that time. Value columns are named
    ``src_<value>`` and ``dst_<value>``. Edge rows are deduplicated.
    """
    valid_edges = edges.select("key", "src", "dst", "created_at").dropna()
    endpoints_sql = f"posexplode(array(src, dst)) AS (side, {feed.key})"
    probes = valid_edges.selectExpr(
        "key AS probe_id", "created_at AS at", endpoints_sql
    )
    endpoints = feed.as_of(snapshot, changes, probes)
    value_aggs = [
        expr(f"first({name}) FILTER (WHERE side = {side}) AS {prefix}_{name}")
        for side, prefix in enumerate(("src", "dst"))
        for name in feed.values
    ]
    pivoted = endpoints.groupBy(expr("probe_id AS key")).agg(
        count("*").alias("_alive"), *value_aggs
    )
    return pivoted.where("_alive = 2").drop("_alive")


def timed_rings(edges: DataFrame, max_span: timedelta) -> DataFrame:
    """Find 3-cycles a -> b -> c -> a with strictly increasing timestamps within ``max_span``.

    Edges need a unique ``key`` plus ``src``, ``dst`` and ``created_at``. To avoid join fan-out from
    parallel edges, the search runs on cells: distinct (src, dst, time bucket) combinations.
    Only cells that form a cycle are joined back to their edges.
    """
    window_micros = duration_to_micros(max_span)
    bucketed = stage(
        edges.where("src != dst AND created_at IS NOT NULL")
        .select("key", "src", "dst", to_micros("created_at").alias("at"))
        .withColumn("period", bucket("at", window_micros))
    )
    cycles = stage(_find_cell_triangles(bucketed.select(*_CELL_KEYS).distinct()))
    cells = cycles.selectExpr(
        "stack(3, a, b, ab_period, b, c, bc_period, c, a, ca_period)"
    )
    bucketed = stage(
        skew_safe_join(
            bucketed, cells.toDF(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
        )
    )
    for name, start, end in (("ab", "a", "b"), ("bc", "b", "c"), ("ca", "c", "a")):
        cell_cols = [f"src AS {start}", f"dst AS {end}", f"period AS {name}_period"]
        cell_edges = bucketed.selectExpr(
            *cell_cols, f"struct(at, key, src, dst) AS {name}"
        )
        cycles = cycles.join(cell_edges, [start, end, f"{name}_period"])
    return (
        cycles.selectExpr("sort_array(array(ab, bc, ca)) AS ring")
        .selectExpr("ring[0] AS first", "ring[1] AS second", "ring[2] AS third")
        .where(
            "first.dst = second.src AND first.at < second.at AND second.at < third.at"
        )
        .selectExpr(
            "first.key AS first_link",
            "second.key AS second_link",
            "third.key AS third_link",
            "first.src AS origin_id",
            "third.at - first.at AS span_micros",
        )
        .where(f"span_micros <= {window_micros}")
    )


def _find_cell_triangles(cells: DataFrame) -> DataFrame:
    """Find the distinct cycles a -> b -> c -> a among cells in the same or adjacent time buckets.

    Each cycle is anchored at its lowest-degree vertex b, which avoids a self-join on a supernode.
    """
    endpoints = cells.selectExpr("explode(array(src, dst)) AS id")
    degrees = endpoints.groupBy("id").count()
    ranked = skew_safe_join(
        cells, degrees.selectExpr("id AS src", "count AS src_load"), "src"
    )
    ranked = skew_safe_join(
        ranked, degrees.selectExpr("id AS dst", "count AS dst_load"), "dst"
    )
    orientation_sql = (
        "src_load < dst_load OR (src_load = dst_load AND src < dst) AS rises"
    )
    ranked = stage(ranked.selectExpr("src", "dst", "period", orientation_sql))
    incoming = ranked.where("NOT rises").selectExpr(
        "src AS a",
        "dst AS b",
        "period AS ab_period",
        "explode(array(period - 1, period, period + 1)) AS bc_period",
    )
    outgoing = ranked.where("rises").selectExpr(
        "src AS b", "dst AS c", "period AS bc_period"
    )
    closing = ranked.selectExpr("src AS c", "dst AS a", "period AS ca_period")
    candidate_periods = (
        "sequence(greatest(ab_period, bc_period) - 1, least(ab_period, bc_period) + 1)"
    )
    return (
        incoming.join(outgoing, ["b", "bc_period"])
        .where("a != c")
        .selectExpr("*", f"explode({candidate_periods}) AS ca_period")
        .join(closing, ["c", "a", "ca_period"])
    )
