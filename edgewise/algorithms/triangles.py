"""Exact and approximate triangle counting.

Each pair is oriented from its lower-degree endpoint to the other (Schank and Wagner, 2005). This
limits every vertex to sqrt(2m) successors regardless of its degree, so successor lists stay short
and each triangle is found exactly once, in the intersection of two lists.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count

from edgewise.plans.scratch import save, stage
from edgewise.session import get_parallelism
from edgewise.sources.tables import create_local_df


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Return the ``degree`` and number of ``triangles`` for each non-isolated ``id``."""
    pairs = stage(pairs)
    degrees = stage(_compute_degrees(pairs))
    common_successors = _find_common_successors(
        stage(_collect_successors(pairs, degrees))
    )
    triangle_vertices = common_successors.selectExpr(
        "src", "dst", "explode(third) AS third"
    ).selectExpr("explode(array(src, dst, third)) AS id")
    triangle_counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    return degrees.join(triangle_counts, "id", "left").fillna(0, ["triangles"])


def estimate_triangles(
    pairs: DataFrame,
    relative_error: float = 0.1,
    failure_prob: float = 1e-4,
    seed: int = 0,
    first_sample: int = 100_000,
) -> DataFrame:
    """Return the exact ``pair_count`` and ``wedges``, a ``triangle_estimate`` and ``transitivity``.

    Triangles are counted on a sample of pairs, which grows until it has enough triangles for a
    Chernoff bound to guarantee ``relative_error`` with probability 1 - ``failure_prob``. Graphs
    with too few triangles, or at most ``first_sample`` pairs, are counted exactly.
    """
    saved = save(pairs, pairs="count(1)")
    degrees = save(
        _compute_degrees(saved.rows), wedges="sum(degree * (degree - 1) div 2)"
    )
    successors = save(
        _collect_successors(saved.rows, degrees.rows), longest="max(size(successors))"
    )
    pair_count = saved.metrics["pairs"]
    wedges = degrees.metrics["wedges"] or 0
    min_count = (
        3
        * (successors.metrics["longest"] or 0)
        * log(2 / failure_prob)
        / relative_error**2
    )

    fraction = min(1.0, first_sample / max(pair_count, 1))
    while True:
        sample_filter = (
            f"pmod(xxhash64({seed}L, src, dst), {2**53}L) < {int(fraction * 2**53)}L"
        )
        common_successors = _find_common_successors(successors.rows, sample_filter)
        triangle_count = (
            common_successors.selectExpr("sum(size(third))").first()[0] or 0
        )
        if triangle_count >= min_count or fraction == 1.0:
            break
        fraction = min(
            1.0,
            fraction * max(2.0, 1.5 * min_count / max(triangle_count, min_count / 64)),
        )

    estimate = round(triangle_count / fraction)
    return create_local_df(
        pairs.sparkSession,
        [(pair_count, wedges, estimate, 3 * estimate / wedges if wedges else 0.0)],
        "pair_count bigint, wedges bigint, triangle_estimate bigint, transitivity double",
    )


def orient_by_degree(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Orient each pair from its lower-degree endpoint to the other, breaking ties by lower id."""
    degrees = stage(_compute_degrees(pairs)) if degrees is None else degrees
    for end in ("src", "dst"):
        pairs = pairs.join(degrees.toDF(end, f"{end}_degree"), end)
    in_order = "src_degree <= dst_degree"
    return pairs.selectExpr(
        f"if({in_order}, src, dst) AS src", f"if({in_order}, dst, src) AS dst"
    )


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS id")
    return endpoints.groupBy("id").agg(count("*").alias("degree"))


def _collect_successors(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    oriented = orient_by_degree(pairs, degrees).toDF("id", "successor")
    # List intersection is expensive relative to the data size, so repartition to keep parallelism.
    repartitioned = oriented.repartition(get_parallelism(pairs.sparkSession), "id")
    return repartitioned.groupBy("id").agg(
        collect_list("successor").alias("successors")
    )


def _find_common_successors(
    successors: DataFrame, pair_filter: str = "true"
) -> DataFrame:
    """Return the common successors (``third``) of each pair matching ``pair_filter``."""
    arcs = successors.where("size(successors) > 1").selectExpr(
        "id AS src", "explode(successors) AS dst", "successors AS from_src"
    )
    joined = arcs.where(pair_filter).join(successors.toDF("dst", "from_dst"), "dst")
    return joined.selectExpr(
        "src", "dst", "array_intersect(from_src, from_dst) AS third"
    )
