"""Jobs for connected components, entity resolution, community detection and cohesion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewise.algorithms import communities, components, cores, triangles
from edgewise.functions.text import fold_ascii
from edgewise.graph import PropertyGraph
from edgewise.jobs.film_sql import NEIGHBOURS_CTE
from edgewise.operators import storage
from edgewise.operators.topology import (
    get_distinct_arcs,
    get_undirected_pairs,
    get_vertex_keys,
)
from edgewise.plans.frames import union_all
from edgewise.plans.network import gather
from edgewise.sources.films import load_film_graph
from edgewise.sources.store import Output, Store
from edgewise.sources.tables import Source


def connected_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the weakly connected components of the contact graph.

    A component's ID is its smallest vertex key. Isolated vertices form singleton components.
    """
    graph = load_film_graph(spark, source)
    components_df = components.connected_components(
        get_undirected_pairs(graph, "CONNECTS_TO")
    )
    result_df = components.with_singletons(
        get_vertex_keys(graph, "Person"), components_df
    )
    return result_df.toDF("person_id", "component_id", "component_size")


def strong_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the strongly connected components of the contact graph.

    A component's ID is its smallest vertex key. Vertices not on a cycle form singleton components.
    """
    graph = load_film_graph(spark, source)
    components_df = components.strong_components(
        get_distinct_arcs(graph, "CONNECTS_TO")
    )
    result_df = components.with_singletons(
        get_vertex_keys(graph, "Person"), components_df
    )
    return result_df.toDF("person_id", "component_id", "component_size")


def alias_clusters(
    spark: SparkSession, source: Source, max_accounts_per_alias: int = 20
) -> DataFrame:
    """Resolve accounts into identities by clustering on shared aliases.

    Aliases are trimmed and lowercased, and matching is transitive. Aliases shared by more than
    ``max_accounts_per_alias`` accounts, such as 'guest', are ignored as non-identifying.
    """
    graph = load_film_graph(spark, source)
    clusters_df = _cluster_by_alias(graph, max_accounts_per_alias)
    result_df = components.with_singletons(
        get_vertex_keys(graph, "Person"), clusters_df
    )
    return result_df.toDF("person_id", "cluster_id", "cluster_size")


def _cluster_by_alias(graph: PropertyGraph, max_accounts_per_alias: int) -> DataFrame:
    aliases = graph.V(labels=["Person"]).keep(holder="key").values("aliases")
    account_aliases_df = aliases.project(id="holder", value=fold_ascii("value")).where(
        "value != ''"
    )
    return components.cluster_by_shared_value(
        account_aliases_df, max_accounts_per_alias
    )


def merge_duplicate_vertices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    max_accounts_per_alias: int = 20,
) -> DataFrame:
    """Merge each cluster from ``alias_clusters`` into one vertex and write the resulting graph.

    The merged vertex keeps the smallest key, all aliases and the first value of every other
    property. Edges are remapped to it, so links within a cluster become self-loops. The returned
    counts are computed from the written graph.
    """
    graph = load_film_graph(spark, source)
    store = Store(spark, output)
    clusters_df = _cluster_by_alias(graph, max_accounts_per_alias)
    storage.merge_vertices(graph, "Person", clusters_df, store)

    merged_graph = storage.read_graph(spark, store.folder)
    endpoints_expr = "stack(2, src, 1, 0, int(src = dst), dst, 0, 1, 0) (id, links_out, links_in, self_loops)"
    count_dfs = [
        clusters_df.selectExpr("component AS id", "1 AS members"),
        merged_graph.edges("ACTED_IN", "DIRECTED").selectExpr(
            "src AS id", "1 AS credits"
        ),
        merged_graph.edges("CONNECTS_TO").selectExpr(endpoints_expr),
    ]
    count_columns = ["credits", "links_out", "links_in", "self_loops"]
    totals_df = gather(
        union_all(count_dfs),
        **{name: f"sum({name})" for name in ("members", *count_columns)},
    )
    people_df = merged_graph.vertices("Person").selectExpr(
        "key AS id", "name", "age", "city", "aliases"
    )
    return (
        people_df.join(totals_df, "id", "left")
        .fillna({"members": 1} | dict.fromkeys(count_columns, 0))
        .selectExpr(
            "id AS person_id",
            "members",
            "name",
            "age",
            "city",
            "aliases",
            *count_columns,
        )
    )


def label_propagation(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Detect communities by repeatedly assigning each person their neighbours' most frequent label.

    Updates are synchronous and ties go to the largest label, so the result is deterministic.
    """
    graph = load_film_graph(spark, source)
    labels_df = communities.propagate_labels(
        get_undirected_pairs(graph, "CONNECTS_TO"), iterations
    )
    people_df = get_vertex_keys(graph, "Person")
    result_df = components.with_singletons(people_df, labels_df.toDF("id", "component"))
    return result_df.toDF("person_id", "community_id", "community_size")


def modularity_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities with the Louvain method and report the resulting modularity.

    Unlike label propagation, this doesn't let a supernode's label dominate the graph. A community's
    ID is its smallest vertex key.
    """
    graph = load_film_graph(spark, source)
    membership_df, modularity = communities.louvain(
        get_undirected_pairs(graph, "CONNECTS_TO")
    )
    return (
        get_vertex_keys(graph, "Person")
        .join(membership_df, "id", "left")
        .selectExpr("id AS person_id", "coalesce(community, id) AS community_id")
        .withColumn("modularity", lit(modularity))
    )


def core_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the k-core decomposition of the contact graph.

    A person's core number is the largest k for which they belong to a subgraph where every vertex
    has degree at least k.
    """
    graph = load_film_graph(spark, source)
    cores_df = cores.core_numbers(get_undirected_pairs(graph, "CONNECTS_TO"))
    result_df = get_vertex_keys(graph, "Person").join(cores_df, "id", "left").fillna(0)
    return result_df.toDF("person_id", "degree", "core_number")


def triangle_clustering(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient.

    Edges are treated as undirected, and counts are exact even for supernodes.
    """
    graph = load_film_graph(spark, source)
    counts_df = triangles.count_triangles(get_undirected_pairs(graph, "CONNECTS_TO"))
    clustering_expr = (
        "if(degree < 2, 0, 2 * triangles / (degree * (degree - 1D))) AS clustering"
    )
    result_df = get_vertex_keys(graph, "Person").join(counts_df, "id", "left").fillna(0)
    return result_df.selectExpr(
        "id AS person_id", "degree", "triangles", clustering_expr
    )


TRIANGLE_CLUSTERING_SQL = f"""
WITH {NEIGHBOURS_CTE}, pairs AS (FROM neighbours WHERE src < dst), corners AS (
    SELECT unnest([a.src, b.src, b.dst]) AS corner
    FROM pairs a JOIN pairs b ON b.src = a.dst JOIN pairs c ON c.src = a.src AND c.dst = b.dst
), counted AS (
    SELECT person_id, (SELECT count(*) FROM neighbours WHERE src = person_id) AS degree,
           (SELECT count(*) FROM corners WHERE corner = person_id) AS triangles
    FROM people
)
SELECT *, if(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) AS clustering FROM counted
"""
