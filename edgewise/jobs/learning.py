"""Graph machine learning jobs. Each predictive model holds out every fifth key for evaluation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.text import fold_ascii
from edgewise.functions.values import finite_or_null
from edgewise.learning import quality
from edgewise.learning.classes import classify_vertices
from edgewise.learning.embeddings import embed_vertices
from edgewise.learning.links import score_candidates
from edgewise.learning.numbers import predict_numeric_values
from edgewise.operators.topology import get_distinct_arcs, get_undirected_pairs
from edgewise.sources.films import load_film_graph
from edgewise.sources.store import Output, Store, write_output_table
from edgewise.sources.tables import Source


def classify_account_type(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Predict the account type of people in the holdout set or with a null account type.

    People mostly connect to others of the same type, so neighbour types are the main signal. The
    report contains the accuracy on the holdout set.
    """
    graph = load_film_graph(spark, source)
    numeric_features = {
        "age": "if(age BETWEEN 1 AND 110, age, NULL)",
        "verified": "int(verified)",
        "alias_count": "log1p(array_size(aliases))",
        "year_joined": "year(created_at) - 2020",
        "profile_size": "log1p(length(profile))",
    }
    people = graph.vertices("Person").selectExpr(
        "key AS id",
        "account_type",
        "if(key % 5 = 0, NULL, account_type) AS known",
        "city",
        *(f"{expr} AS {name}" for name, expr in numeric_features.items()),
    )
    pairs = get_undirected_pairs(graph, "CONNECTS_TO")
    predictions = classify_vertices(
        people.drop("account_type"), pairs, list(numeric_features), "city"
    )
    result = people.join(predictions, "id").selectExpr(
        "id AS person_id",
        "account_type AS actual_type",
        "predicted AS predicted_type",
        "confidence",
    )
    report_fn = partial(
        quality.accuracy, actual="actual_type", predicted="predicted_type"
    )
    return _publish_with_report(result, output, report_fn)


def predict_links(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: str = "2025-03-01",
) -> DataFrame:
    """Score how likely people two hops apart before ``cutoff`` are to link on or after that date.

    Only links created before the cutoff contribute to features. The report contains ranking metrics
    for the held-out senders.
    """
    graph = load_film_graph(spark, source)
    before_cutoff = f"created_at < TIMESTAMP_NTZ '{datetime.fromisoformat(cutoff)}'"
    flags = {
        "old": f"bool_or({before_cutoff})",
        "later": f"bool_or(NOT {before_cutoff})",
    }
    arcs = get_distinct_arcs(
        graph, "CONNECTS_TO", where="created_at IS NOT NULL", **flags
    )
    people = graph.vertices("Person").selectExpr("key AS id", "city")
    scored = score_candidates(people, arcs, "city", held_out="src % 5 = 0")
    report_fn = partial(quality.ranking_quality, truth="linked_later", score="score")
    result = scored.toDF("src_id", "dst_id", "linked_later", "score")
    return _publish_with_report(result, output, report_fn)


def predict_movie_rating(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Predict ratings for held-out and unrated movies from cast, crew and genres.

    Features come from the ratings of other movies with the same people, genres and series. The
    report contains the error on the holdout set.
    """
    graph = load_film_graph(spark, source)
    cleaned_movies = graph.vertices("Movie").withColumn(
        "rating", finite_or_null("rating")
    )
    movies = cleaned_movies.selectExpr(
        "key AS id",
        "rating",
        "if(key % 5 = 0, NULL, rating) AS known",
        "if(release_year BETWEEN 1880 AND 2100, release_year - 2000, NULL) AS year",
        "genres",
    )
    genres = movies.selectExpr("id", "explode(genres) AS genre")
    memberships = {
        "actor": graph.edges("ACTED_IN").selectExpr("dst AS id", "src AS member"),
        "director": graph.edges("DIRECTED").selectExpr("dst AS id", "src AS member"),
        "genre": genres.select("id", fold_ascii("genre").alias("member")),
        "series": graph.edges("SEQUEL_OF").selectExpr(
            "explode(array(src, dst)) id", "dst member"
        ),
    }
    predictions = predict_numeric_values(
        movies.select("id", "known", "year"), memberships, ["year"]
    )
    result = movies.join(predictions, "id").selectExpr(
        "id AS movie_id", "rating AS actual_rating", "predicted AS predicted_rating"
    )
    report_fn = partial(
        quality.squared_error, actual="actual_rating", predicted="predicted_rating"
    )
    return _publish_with_report(result, output, report_fn)


def vertex_embeddings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    dimensions: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Learn an embedding for each person with contacts and write the ``embeddings`` property table.

    Embeddings are normalised to unit length. People who are close in the graph get embeddings with
    a high dot product.
    """
    embeddings = embed_vertices(
        get_undirected_pairs(load_film_graph(spark, source), "CONNECTS_TO"),
        dimensions,
        seed=seed,
    )
    return write_output_table(
        embeddings.withColumnRenamed("id", "person_id"), output, "embeddings"
    )


def _publish_with_report(
    predictions: DataFrame, output: Output, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the ``predictions`` table and a JSON ``quality`` report."""
    with Store(predictions.sparkSession, output).commit() as transaction:
        written = transaction.replace("predictions", predictions)
        transaction.replace("quality", report_fn(written), "json")
    return written
