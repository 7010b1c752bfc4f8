"""Jobs that compute vertex centrality scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from edgewise.algorithms import centrality
from edgewise.operators.topology import (
    VertexIdEncoder,
    get_distinct_arcs,
    get_valid_edges,
    get_vertex_keys,
)
from edgewise.plans.frames import union_all
from edgewise.plans.network import to_bidirectional_arcs
from edgewise.plans.scratch import stage
from edgewise.sources.films import load_film_graph
from edgewise.sources.tables import Source


def pagerank(spark: SparkSession, source: Source, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every person in the contact graph.

    Parallel edges are deduplicated and self-loops are ignored. Scores sum to 1.
    """
    graph = load_film_graph(spark, source)
    people_df = get_vertex_keys(graph, "Person")
    arcs_df = get_distinct_arcs(graph, "CONNECTS_TO")
    return centrality.pagerank(people_df, arcs_df, iterations).toDF(
        "person_id", "score"
    )


def personalized_pagerank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute personalized PageRank for people and movies over acting and directing credits.

    Each person-movie edge is weighted by its number of credits, and every restart goes to a
    verified person.
    """
    graph = load_film_graph(spark, source)
    encoder = VertexIdEncoder(graph)
    credit_dfs = (
        get_valid_edges(graph, edge_type) for edge_type in ("ACTED_IN", "DIRECTED")
    )
    credit_counts_df = (
        union_all(map(encoder.arcs, credit_dfs)).groupBy("src", "dst").count()
    )
    arcs_df = to_bidirectional_arcs(
        credit_counts_df.withColumnRenamed("count", "weight")
    )
    restart_weight = expr("if(verified, 1, 0)")
    vertices_df = graph.vertices().select(
        encoder.number("label", "key"), restart_weight
    )
    scores_df = centrality.pagerank(
        vertices_df.toDF("id", "restart"), arcs_df, iterations
    )
    return scores_df.withColumn("id", encoder.text_id("id"))


def landmark_betweenness(
    spark: SparkSession, source: Source, num_landmarks: int = 8
) -> DataFrame:
    """Compute betweenness centrality using the people with the highest out-degree as sources.

    Exact betweenness would require a search from every vertex. Scores are not normalised, and are
    0 for people who lie on no shortest path from a landmark.
    """
    graph = load_film_graph(spark, source)
    arcs_df = stage(get_distinct_arcs(graph, "CONNECTS_TO"))
    # A landmark with no outgoing arcs contributes nothing, so only source vertices are ranked.
    landmark_rows = (
        arcs_df.groupBy("src").count().orderBy(desc("count"), "src").take(num_landmarks)
    )
    scores_df = centrality.landmark_betweenness(
        arcs_df, [row["src"] for row in landmark_rows]
    )
    people_df = get_vertex_keys(graph, "Person").join(scores_df, "id", "left")
    return people_df.fillna(0).withColumnRenamed("id", "person_id")
