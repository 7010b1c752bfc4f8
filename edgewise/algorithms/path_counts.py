"""Count short paths without enumerating them.

Walks are rows of ``start``, the ``id`` reached, ``hops`` and the walk count ``ways``. Expanding
through a hub (a vertex with high in- and out-degree) would duplicate its downstream rows for every
start that reaches it. Walks therefore stop at the first hub, and walks leaving a hub are counted
once for all starts. A vertex is a hub if more than ``hub_threshold`` two-hop walks pass through it,
by default one task's share of the arcs. Walks through other hot keys are spread over a task grid.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, count_distinct, expr, lit

from edgewise.plans.broadcast import get_broadcast_threshold, estimate_row_bytes
from edgewise.plans.frames import union_all
from edgewise.plans.network import gather
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import (
    SkewGrid,
    block_count_sql,
    grid_join,
    hot_rows,
    skew_safe_join,
)
from edgewise.session import get_parallelism

_JoinFn = Callable[[DataFrame, DataFrame], DataFrame]

# Walks one task can enumerate without noticeable delay, as a multiple of the hot-key row threshold.
_WALKS_PER_HOT_ROW = 10


def count_trails(
    arcs: DataFrame, starts: DataFrame, hub_threshold: int | None = None
) -> DataFrame:
    """Count trails (no repeated edge) and their end vertices per ``start`` and ``hops`` (1 to 3).

    Arcs have ``ways``, their number of parallel edges, and may be self-loops. A walk this short
    repeats an edge only by taking a self-loop twice or by following a -> b -> a -> b, so all walks
    are counted and those cases are subtracted.
    """
    arcs, hubs, join_fn = _plan_hub_join(arcs, hub_threshold)
    non_hub_arcs = _exclude_hubs(arcs, hubs, "src")
    walks = _enumerate_walks(arcs, starts, 2, non_hub_arcs, join_fn)
    three_hop_walks = _extend_walks(walks.where("hops = 2"), non_hub_arcs, join_fn)
    trails = _aggregate_walks(
        union_all(
            [
                walks,
                three_hop_walks,
                _repeated_edge_corrections(walks.where("hops = 1"), arcs),
            ]
        )
    )
    if hubs is None:
        partial_counts = [
            trails.selectExpr("start", "hops", "ways", "int(ways > 0) AS ends")
        ]
    else:
        partial_counts = _count_trails_through_hubs(
            stage(trails), walks, _enumerate_walks(arcs, hubs, 2, arcs, join_fn), hubs
        )
    return (
        union_all(partial_counts)
        .groupBy("start", "hops")
        .agg(F.sum("ways").alias("paths"), F.sum("ends").alias("end_vertices"))
        .where("paths > 0")
    )


def _repeated_edge_corrections(one_hop_walks: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return negative counts for the two- and three-hop walks that repeat an edge."""
    self_loops = arcs.where("src = dst")
    # A self-loop taken three times matches all three cases but must be subtracted only once.
    three_hop_repeats_sql = "start_loops + end_loops + back - if(start = id, 2, 0)"
    return (
        one_hop_walks.join(
            self_loops.selectExpr("src AS start", "ways AS start_loops"),
            "start",
            "left",
        )
        .join(self_loops.selectExpr("src AS id", "ways AS end_loops"), "id", "left")
        .join(
            arcs.selectExpr("dst AS start", "src AS id", "ways AS back"),
            ["start", "id"],
            "left",
        )
        .fillna(0, ["start_loops", "end_loops", "back"])
        .selectExpr(
            "start",
            "id",
            f"stack(2, 2, -ways * int(start = id), 3, -ways * ({three_hop_repeats_sql})) AS (hops, ways)",
        )
    )


def _count_trails_through_hubs(
    trails: DataFrame, walks: DataFrame, from_hubs: DataFrame, hubs: DataFrame
) -> list[DataFrame]:
    """Return partial ``ways`` and ``ends`` that sum to the totals, given the hub-free trails."""
    hub_suffixes = from_hubs.toDF("hub", "id", "rest", "ways_beyond")
    hub_prefixes = stage(
        walks.join(hubs, "id", "left_semi")
        .selectExpr(
            "start",
            "id AS hub",
            "ways",
            "hops",
            "explode(sequence(1, 3 - hops)) AS rest",
        )
        .withColumn("hops", expr("hops + rest"))
    )
    totals = hub_suffixes.groupBy("hub", "rest").agg(
        F.sum("ways_beyond").alias("total")
    )
    paths = skew_safe_join(hub_prefixes, totals, ["hub", "rest"]).withColumn(
        "ways", expr("ways * total")
    )

    # Starts that reach the same hubs with the same remaining hops reach the same vertices via them.
    classes = hub_prefixes.groupBy("start", "hops").agg(
        expr("sort_array(collect_list(struct(hub, rest))) AS class")
    )
    reachable = classes.select("class").distinct().selectExpr("class", "inline(class)")
    reachable = grid_join(reachable, hub_suffixes, ["hub", "rest"])
    reachable_counts = reachable.groupBy("class").agg(
        count_distinct("id").alias("ends")
    )

    join_keys = ["start", "hops", "id"]
    overlap = (
        trails.select(*join_keys)
        .join(hub_prefixes, ["start", "hops"])
        .join(hub_suffixes, ["hub", "rest", "id"])
    )
    overlap = overlap.groupBy(*join_keys).agg(expr("sum(ways * ways_beyond) AS more"))
    end_count_sql = "int(ways + coalesce(more, 0) > 0) - int(more IS NOT NULL) AS ends"
    non_hub_counts = trails.join(overlap, join_keys, "left").selectExpr(
        "start", "hops", "ways", end_count_sql
    )
    return [
        paths,
        skew_safe_join(classes, reachable_counts, "class").drop("class"),
        non_hub_counts,
    ]


def pair_distances(
    arcs: DataFrame, pairs: DataFrame, max_hops: int, hub_threshold: int | None = None
) -> DataFrame:
    """Return each pair's ``distance``, if at most ``max_hops``, and ``path_count`` at that distance.

    Pairs are distinct rows of two different vertices, ``origin`` and ``goal``. A bidirectional
    search expands forward from the origins and backward from the goals for half the distance each.
    """
    arcs, hubs, _ = _plan_hub_join(
        arcs.selectExpr("src", "dst", "1L AS ways"), hub_threshold
    )
    reversed_arcs = arcs.selectExpr("dst AS src", "src AS dst", "ways")
    forward_arcs, backward_arcs = (
        _exclude_hubs(df, hubs, "src") for df in (arcs, reversed_arcs)
    )
    pairs = stage(pairs)
    forward_hops = (max_hops + 1) // 2

    forward_walks = _enumerate_walks(
        arcs, pairs.selectExpr("origin AS id"), forward_hops, forward_arcs
    )
    partial_counts = [
        pairs.join(
            forward_walks.toDF("origin", "goal", "hops", "ways"), ["origin", "goal"]
        )
    ]
    if max_hops > 1:
        unmatched_pairs = pairs.join(partial_counts[0], ["origin", "goal"], "left_anti")
        backward_walks = _enumerate_walks(
            reversed_arcs,
            pairs.selectExpr("goal AS id"),
            max_hops - forward_hops,
            backward_arcs,
        )
        partial_counts.append(
            _join_walks_at_midpoint(
                unmatched_pairs,
                _exclude_hubs(
                    forward_walks.where(f"hops = {forward_hops}"), hubs, "id"
                ),
                backward_walks,
            )
        )
    if max_hops > 1 and hubs is not None:
        to_hubs = _enumerate_walks(
            reversed_arcs, hubs, max_hops - 1, backward_arcs
        ).toDF("id", "start", "hops", "ways")
        from_hubs = _enumerate_walks(arcs, hubs, max_hops - 1, arcs).toDF(
            "id", "start", "hops", "ways"
        )
        partial_counts.append(_join_walks_at_midpoint(pairs, to_hubs, from_hubs))

    lengths = range(1, max_hops + 1)
    counts_by_length = [
        expr(f"sum(ways) FILTER (WHERE hops = {n}) AS ways{n}") for n in lengths
    ]
    distance = coalesce(*(expr(f"if(ways{n} > 0, {n}, NULL)") for n in lengths))
    path_count = coalesce(*(f"ways{n}" for n in lengths), lit(0))
    return (
        union_all([pairs, *partial_counts])
        .groupBy("origin", "goal")
        .agg(*counts_by_length)
        .select(
            "origin", "goal", distance.alias("distance"), path_count.alias("path_count")
        )
    )


def _join_walks_at_midpoint(
    pairs: DataFrame, from_origins: DataFrame, from_goals: DataFrame
) -> DataFrame:
    """Join each pair's forward and backward walks on their end vertex, smaller side first."""
    forward_walks = from_origins.selectExpr(
        "start AS origin", "id", "hops AS hops1", "ways AS ways1"
    )
    backward_walks = from_goals.selectExpr(
        "start AS goal", "id", "hops AS hops2", "ways AS ways2"
    )
    with_counts = skew_safe_join(
        pairs, forward_walks.groupBy("origin").agg(count("*").alias("ahead")), "origin"
    )
    with_counts = stage(
        skew_safe_join(
            with_counts,
            backward_walks.groupBy("goal").agg(count("*").alias("behind")),
            "goal",
        )
    )
    joined = [
        grid_join(with_counts.where("ahead <= behind"), forward_walks, "origin").join(
            backward_walks, ["goal", "id"]
        ),
        grid_join(with_counts.where("ahead > behind"), backward_walks, "goal").join(
            forward_walks, ["origin", "id"]
        ),
    ]
    return union_all(joined).selectExpr(
        "origin", "goal", "hops1 + hops2 hops", "ways1 * ways2 ways"
    )


def _plan_hub_join(
    arcs: DataFrame, hub_threshold: int | None
) -> tuple[DataFrame, DataFrame | None, _JoinFn]:
    """Return the saved arcs, the hub ``id``s (or None), and a join function for extending walks.

    The join needs no key counts: it broadcasts small arc sets, or else uses a degree-based grid.
    """
    spark = arcs.sparkSession
    saved = save(arcs, arcs="count(1)")
    if hub_threshold is None:
        hub_threshold = max(
            saved.metrics["arcs"] / get_parallelism(spark),
            _WALKS_PER_HOT_ROW * hot_rows(spark),
        )
    vertex_stats = gather(
        saved.rows.selectExpr("stack(2, src, true, dst, false) AS (id, leaving)"),
        hub=f"double(count_if(leaving)) * count_if(NOT leaving) > {hub_threshold}",
        _rows=block_count_sql(spark, "count_if(NOT leaving)"),
        _columns=block_count_sql(spark, "count_if(leaving)"),
    )
    is_hot_sql = "bigint(_rows) * _columns > 1"
    skewed = save(
        vertex_stats.where(f"hub OR {is_hot_sql}"),
        hubs="count_if(hub)",
        busy=f"count_if({is_hot_sql})",
    )
    grid = SkewGrid(
        skewed.rows.where(is_hot_sql).drop("hub") if skewed.metrics["busy"] else None
    )

    def join_arcs(walks: DataFrame, onward: DataFrame) -> DataFrame:
        if saved.metrics["arcs"] * estimate_row_bytes(onward) > get_broadcast_threshold(
            spark
        ):
            return grid_join(walks, onward, "id", grid)
        return walks.repartition(get_parallelism(spark), "start", "id").join(
            broadcast(onward), "id"
        )

    return (
        saved.rows,
        skewed.rows.where("hub").select("id") if skewed.metrics["hubs"] else None,
        join_arcs,
    )


def _skew_aware_join(walks: DataFrame, onward: DataFrame) -> DataFrame:
    return grid_join(walks, onward, "id")


def _exclude_hubs(df: DataFrame, hubs: DataFrame | None, column: str) -> DataFrame:
    return df if hubs is None else df.join(hubs.toDF(column), column, "left_anti")


def _enumerate_walks(
    arcs: DataFrame,
    starts: DataFrame,
    max_hops: int,
    onward: DataFrame,
    join_fn: _JoinFn = _skew_aware_join,
) -> DataFrame:
    """Return walks of up to ``max_hops`` from each ``id``: one hop on ``arcs``, then ``onward``."""
    first_hop = skew_safe_join(
        arcs, starts.selectExpr("id AS src").distinct(), "src", "left_semi"
    )
    layers = [
        stage(first_hop.selectExpr("src AS start", "dst AS id", "1 AS hops", "ways"))
    ]
    while len(layers) < max_hops:
        layers.append(
            stage(_aggregate_walks(_extend_walks(layers[-1], onward, join_fn)))
        )
    return union_all(layers)


def _extend_walks(
    walks: DataFrame, arcs: DataFrame, join_fn: _JoinFn = _skew_aware_join
) -> DataFrame:
    extended = join_fn(walks, arcs.selectExpr("src AS id", "dst", "ways AS arc_ways"))
    return extended.selectExpr(
        "start", "dst AS id", "hops + 1 AS hops", "ways * arc_ways AS ways"
    )


def _aggregate_walks(walks: DataFrame) -> DataFrame:
    return walks.groupBy("start", "id", "hops").agg(F.sum("ways").alias("ways"))
