"""Deterministic random sampling of a graph.

Each random choice is a hash of the seed and the item being sampled, so task retries produce the
same sample and results don't depend on input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from edgewise.plans.network import to_bidirectional_arcs
from edgewise.plans.ordering import RunningTotal, with_ordered_scans
from edgewise.plans.scratch import stage
from edgewise.plans.skew import top_n_per_group

_STEPS_PER_PLAN = 8


def sample_neighbours(pairs: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` neighbours ``dst`` per ``src``, with ``slot`` and ``degree``."""
    arcs = to_bidirectional_arcs(stage(pairs))
    order_by = [xxhash64(lit(seed), "src", "dst"), "dst"]
    degrees = arcs.groupBy("src").agg(count("*").alias("degree"))
    return top_n_per_group(arcs, ["src"], order_by, sample_size, "slot").join(
        degrees, "src"
    )


def random_walks(
    vertices: DataFrame, arcs: DataFrame, num_walks: int, num_steps: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_walks`` uniform walks per vertex, as ``start``, ``walk_no`` and ``route``.

    A walk ends early only at a vertex with no outgoing arcs. Each vertex's arcs are numbered, and
    a walker joins on the sampled arc number, which avoids join fan-out at hubs.
    """
    arcs = stage(arcs)
    degrees = stage(arcs.groupBy("src").count())
    numbered_arcs = stage(
        with_ordered_scans(arcs, ["src"], ["dst"], choice=RunningTotal())
        .join(degrees.toDF("dst", "next_choices"), "dst", "left")
        .withColumnRenamed("src", "id")
    )
    walkers = vertices.join(degrees.toDF("id", "choices"), "id", "left").selectExpr(
        "id AS start",
        f"explode(sequence(1, {num_walks})) walk_no",
        "id",
        "choices",
        "array(id) route",
    )
    for step in range(num_steps):
        if step and step % _STEPS_PER_PLAN == 0:
            walkers = stage(walkers)
        # Stopped walkers use the raw hash as a salt to avoid join skew at dead ends.
        step_hash = f"xxhash64({seed}L, start, walk_no, size(route))"
        walkers = (
            walkers.selectExpr(
                "*", f"coalesce(pmod({step_hash}, choices) + 1, {step_hash}) AS choice"
            )
            .join(numbered_arcs, ["id", "choice"], "left")
            .selectExpr(
                "start",
                "walk_no",
                "coalesce(dst, id) AS id",
                "next_choices AS choices",
                "if(dst IS NULL, route, array_append(route, dst)) AS route",
            )
        )
    return walkers.select("start", "walk_no", "route")
