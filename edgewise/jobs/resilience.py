"""Jobs that identify the people and links critical to the contact graph's connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgewise.algorithms.forests import cut_vertices, minimum_forest
from edgewise.operators.topology import (
    get_valid_edges,
    get_undirected_pairs,
    get_vertex_keys,
)
from edgewise.plans.skew import skew_safe_join
from edgewise.sources.films import load_film_graph
from edgewise.sources.tables import Source


def minimum_spanning_forest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum spanning forest of the contact graph, treating links as undirected.

    Links with a null weight are excluded, and ties are broken by the smallest link key. Each row
    includes its tree's id (the smallest person id in the tree) and total weight.
    """
    links = get_valid_edges(load_film_graph(spark, source), "CONNECTS_TO").where(
        "weight IS NOT NULL"
    )
    forest = minimum_forest(
        links.selectExpr("src", "dst", "struct(weight, key, src, dst) AS edge")
    )
    forest = forest.select("edge.*", "tree")
    tree_stats = forest.groupBy("tree").agg(
        expr("min(least(src, dst)) AS tree_id"), expr("sum(weight) AS tree_weight")
    )
    return skew_safe_join(forest, tree_stats, "tree").selectExpr(
        "key AS link_id",
        "src AS src_id",
        "dst AS dst_id",
        "weight",
        "tree_id",
        "tree_weight",
    )


def single_points_of_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Find articulation points and bridges in the contact graph, with one row per person.

    Removing a person splits their connected component into ``pieces`` components, with ``cut_off``
    people outside the largest. ``bridges_to`` lists the neighbours connected by a bridge.
    """
    graph = load_film_graph(spark, source)
    cut_stats = cut_vertices(get_undirected_pairs(graph, "CONNECTS_TO"))
    people = get_vertex_keys(graph, "Person").join(cut_stats, "id", "left").fillna(0)
    return people.selectExpr(
        "id AS person_id",
        "pieces",
        "cut_off",
        "coalesce(bridges_to, array()) AS bridges_to",
    )
