"""Approximation and sampling jobs for cases where exact or complete results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from edgewise.algorithms import sampling, sketches, triangles
from edgewise.operators.topology import (
    get_distinct_arcs,
    get_undirected_pairs,
    get_vertex_keys,
)
from edgewise.plans.frames import union_all
from edgewise.sources.films import load_film_graph
from edgewise.sources.tables import Source, open_tables

PROFILED_COLUMNS = (
    "people.name",
    "people.city",
    "people.aliases",
    "movies.title",
    "acting_credits.role_name",
    "links.note",
    "links.created_at",
)


def approx_property_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of ``PROFILED_COLUMNS`` to distinguish identifiers from categories.

    The value count is exact; the distinct count has a standard error of 0.8%.
    """
    tables = open_tables(spark, source)

    def estimate_cardinality(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        is_array = isinstance(tables[table].schema[column].dataType, ArrayType)
        values_df = (
            tables[table]
            .selectExpr(f"explode({column})" if is_array else column)
            .toDF("value")
        )
        return sketches.estimate_distinct(values_df).selectExpr(
            f"'{qualified_name}' AS property", "*"
        )

    return union_all(map(estimate_cardinality, PROFILED_COLUMNS))


def approx_degree_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the degree distribution per edge type and direction to measure skew.

    Returns approximate p50, p90, p99 and p99.9 degrees, with the exact vertex count and maximum
    degree.
    """
    graph = load_film_graph(spark, source)
    columns = ("direction", "per_mille", "vertices", "max_degree", "degree_estimate")
    return union_all(
        sketches.estimate_degree_quantiles(
            graph.edges(edge_type), [500, 900, 990, 999]
        ).selectExpr(f"'{edge_type}' AS edge_type", *columns)
        for edge_type in ("ACTED_IN", "DIRECTED", "CONNECTS_TO")
    )


def approx_supernodes(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Find the ``top_n`` people by approximate in-degree.

    These are the hot keys that cause join skew. Each count's error is below 0.03% of all links.
    """
    links_df = load_film_graph(spark, source).edges("CONNECTS_TO")
    return sketches.estimate_top_receivers(links_df, top_n).withColumnRenamed(
        "id", "person_id"
    )


def approx_reach(spark: SparkSession, source: Source, max_hops: int = 4) -> DataFrame:
    """Estimate each person's k-hop neighbourhood size for every k up to ``max_hops``.

    With supernodes, most exact neighbourhood sets would cover most of the graph after two hops.
    Estimates have a standard error of about 5% and are non-decreasing in k.
    """
    graph = load_film_graph(spark, source)
    reach_df = sketches.estimate_reach(
        get_undirected_pairs(graph, "CONNECTS_TO"), max_hops
    )
    return (
        get_vertex_keys(graph, "Person")
        .join(reach_df, "id", "left")
        .selectExpr("id", f"posexplode(coalesce(reach, array_repeat(1L, {max_hops})))")
        .selectExpr("id AS person_id", "pos + 1 AS hops", "col AS reach_estimate")
    )


def approx_triangle_count(
    spark: SparkSession,
    source: Source,
    seed: int = 0,
    initial_sample_size: int = 100_000,
) -> DataFrame:
    """Estimate the triangle count and transitivity of the contact graph.

    The estimate is within 10% with 99.99% confidence, and is exact for graphs with at most
    ``initial_sample_size`` pairs. Pair and wedge counts are always exact.
    """
    pairs_df = get_undirected_pairs(load_film_graph(spark, source), "CONNECTS_TO")
    return triangles.estimate_triangles(
        pairs_df, seed=seed, first_sample=initial_sample_size
    )


def sample_neighbours(
    spark: SparkSession, source: Source, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` neighbours per person to limit traversal fan-out at supernodes.

    Sampling is uniform over distinct neighbours, regardless of parallel edges, and deterministic
    for a given seed.
    """
    pairs_df = get_undirected_pairs(load_film_graph(spark, source), "CONNECTS_TO")
    sampled_df = sampling.sample_neighbours(pairs_df, sample_size, seed)
    return sampled_df.selectExpr(
        "src AS person_id", "slot", "dst AS neighbour_id", "degree"
    )


def random_walks(
    spark: SparkSession,
    source: Source,
    num_walks: int = 2,
    num_steps: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Generate reproducible random walks from every person in the contact graph.

    Each step picks an outgoing neighbour uniformly at random. A walk ends early only at a vertex
    with no outgoing arcs.
    """
    graph = load_film_graph(spark, source)
    people_df = get_vertex_keys(graph, "Person")
    arcs_df = get_distinct_arcs(graph, "CONNECTS_TO")
    walks_df = sampling.random_walks(people_df, arcs_df, num_walks, num_steps, seed)
    return walks_df.withColumnRenamed("start", "start_id")
