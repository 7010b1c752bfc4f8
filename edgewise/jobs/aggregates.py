"""Jobs that rank, group and aggregate the edges and neighbours of each vertex."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    sort_array,
    transform,
)

from edgewise.functions.text import fold_ascii
from edgewise.functions.times import to_micros
from edgewise.functions.values import finite_or_null
from edgewise.jobs.film_sql import (
    ARCS_CTE,
    CASTS_CTE,
    CONTACTS_CTE,
    GRAPH_CTE,
    normalize_text_sql,
)
from edgewise.operators import topology
from edgewise.operators.percentiles import exact_percentiles
from edgewise.plans.skew import top_n_per_group
from edgewise.sources.films import load_film_graph
from edgewise.sources.tables import Source


def vertex_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the out-degree, in-degree and distinct neighbour count of every vertex.

    Dangling edges are excluded. A self-loop counts towards both degrees but not towards the
    neighbour count.
    """
    return topology.degrees(load_film_graph(spark, source))


VERTEX_DEGREES_SQL = f"""
WITH {GRAPH_CTE}, ends AS (
    SELECT start_id AS id, end_id AS other, true AS leaves FROM attached
    UNION ALL SELECT end_id, start_id, false FROM attached
)
SELECT id, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree,
       count(DISTINCT nullif(other, id)) AS neighbours
FROM vertices LEFT JOIN ends USING (id)
GROUP BY id
"""


def ranked_page(
    spark: SparkSession, source: Source, offset: int = 20, page_size: int = 100
) -> DataFrame:
    """Rank people by how many others have contacted them, and return one page of the ranking.

    Ties are broken by name and then by key, so pagination has no overlaps or gaps.
    """
    graph = load_film_graph(spark, source)
    sender_counts = (
        topology.get_distinct_arcs(graph, "CONNECTS_TO")
        .groupBy("dst")
        .count()
        .toDF("key", "senders")
    )
    people = graph.vertices("Person").join(sender_counts, "key", "left")
    order_by = [desc("senders"), asc_nulls_last("name"), "person_id"]
    # Limit before the window so that only the top rows of each partition are merged and ranked.
    return (
        people.selectExpr("key AS person_id", "name", "coalesce(senders, 0) AS senders")
        .orderBy(*order_by)
        .limit(offset + page_size)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
        .where(col("place") > offset)
    )


RANKED_PAGE_SQL = f"""
WITH {ARCS_CTE}, counted AS (
    SELECT person_id, name, count(src) AS senders FROM people LEFT JOIN arcs ON dst = person_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY senders DESC, name NULLS LAST, person_id)::INT AS place, *
FROM counted QUALIFY place BETWEEN 21 AND 120
"""


def top_edges_per_vertex(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most recent incoming links for each person.

    Duplicate and dangling links are excluded. Links with a null ``created_at`` sort last.
    """
    graph = load_film_graph(spark, source)
    person_keys = topology.get_vertex_keys(graph, "Person")
    links = graph.distinct_frame(graph.source("CONNECTS_TO"))
    order_by = [desc_nulls_last("created_at"), desc("key")]
    # Join on dst after the top-N filter, when even a supernode has only a few rows left.
    return (
        top_n_per_group(
            links.join(person_keys.toDF("src"), "src", "left_semi"),
            ["dst"],
            order_by,
            top_n,
        )
        .join(person_keys.toDF("dst"), "dst", "left_semi")
        .selectExpr(
            "dst AS dst_id", "place", "key AS link_id", "src AS src_id", "created_at"
        )
    )


TOP_EDGES_PER_VERTEX_SQL = f"""
WITH {CONTACTS_CTE}
SELECT dst_id, (row_number() OVER newest)::INT AS place, link_id, src_id, created_at
FROM contacts
WINDOW newest AS (PARTITION BY dst_id ORDER BY created_at DESC NULLS LAST, link_id DESC)
QUALIFY place <= 3
"""


def group_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate movies by director: count, release year range, rating statistics and titles.

    Each movie is counted once per director. NaN and infinite ratings are ignored, and titles are
    sorted.
    """
    graph = load_film_graph(spark, source)
    movies = graph.vertices("Movie").withColumnRenamed("key", "dst")
    return (
        topology.get_distinct_arcs(graph, "DIRECTED")
        .join(movies, "dst")
        .groupBy(col("src").alias("person_id"))
        .agg(
            count("*").alias("movie_count"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            F.sum(finite_or_null("rating")).alias("rating_sum"),
            avg(finite_or_null("rating")).alias("rating_mean"),
            sort_array(collect_list("title")).alias("titles"),
        )
    )


GROUP_AGGREGATES_SQL = """
SELECT person_id, count(*) AS movie_count,
       min(release_year) AS first_year, max(release_year) AS last_year,
       sum(rating) FILTER (isfinite(rating)) AS rating_sum,
       avg(rating) FILTER (isfinite(rating)) AS rating_mean,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS titles
FROM (SELECT DISTINCT person_id, movie_id FROM directing_credits)
JOIN people USING (person_id) JOIN movies USING (movie_id)
GROUP BY person_id
"""


def nested_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Return one record per movie with nested arrays of its directors and roles.

    Directors are deduplicated and sorted by key. Roles have one entry per credit, sorted by credit
    key. Neither array is truncated, and both default to empty rather than null.
    """
    graph = load_film_graph(spark, source)
    people = graph.vertices("Person").selectExpr(
        "key AS src", "key AS person_id", "name"
    )
    # Aggregate directors and roles separately to avoid join fan-out.
    directors = (
        graph.edges("DIRECTED")
        .join(people, "src")
        .groupBy("dst")
        .agg(expr("sort_array(collect_set(struct(person_id, name))) AS directors"))
    )
    credit_struct = "struct(key, struct(person_id, name, role_name) AS role)"
    roles = (
        graph.edges("ACTED_IN")
        .join(people, "src")
        .groupBy("dst")
        .agg(expr(f"sort_array(collect_list({credit_struct})).role AS roles"))
    )
    return (
        graph.vertices("Movie")
        .selectExpr("key AS dst", "title")
        .join(directors, "dst", "left")
        .join(roles, "dst", "left")
        .selectExpr(
            "dst AS movie_id",
            "title",
            "coalesce(directors, array()) AS directors",
            "coalesce(roles, array()) AS roles",
        )
    )


NESTED_PROJECTION_SQL = """
SELECT movie_id, title, coalesce(directors, []) AS directors, coalesce(roles, []) AS roles
FROM movies
LEFT JOIN (
    SELECT movie_id, list({person_id: person_id, name: name} ORDER BY person_id) AS directors
    FROM (SELECT DISTINCT person_id, movie_id FROM directing_credits) JOIN people USING (person_id)
    GROUP BY movie_id
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id,
           list({person_id: person_id, name: name, role_name: role_name} ORDER BY credit_id)
           AS roles
    FROM acting_credits JOIN people USING (person_id)
    GROUP BY movie_id
) USING (movie_id)
"""


def unwind_and_fold(spark: SparkSession, source: Source) -> DataFrame:
    """List each actor's genres with their movie counts, sorted by descending count.

    Genres are trimmed and lowercased first, so variants are grouped together. Each movie is counted
    once per actor and genre.
    """
    graph = load_film_graph(spark, source)
    genres = array_remove(
        array_distinct(transform("genres", lambda g: fold_ascii(g))), ""
    )
    movies = graph.vertices("Movie").select(
        col("key").alias("dst"), genres.alias("genres")
    )
    genre_counts_expr = (
        "collect_list(struct(-count, genre, count)) FILTER (WHERE genre IS NOT NULL)"
    )
    return (
        topology.get_distinct_arcs(graph, "ACTED_IN")
        .join(movies, "dst")
        .selectExpr("src AS person_id", "explode_outer(genres) AS genre")
        .groupBy("person_id", "genre")
        .count()
        .groupBy("person_id")
        .agg(expr(f"sort_array({genre_counts_expr}) AS ranked"))
        .selectExpr(
            "person_id", "ranked.genre AS genres", "ranked.count AS movie_counts"
        )
    )


UNWIND_AND_FOLD_SQL = f"""
WITH {CASTS_CTE}, counted AS (
    SELECT person_id, {normalize_text_sql("entry")} AS genre, count(DISTINCT movie_id) AS n
    FROM (SELECT person_id, movie_id, unnest(genres) AS entry FROM casts)
    WHERE genre <> ''
    GROUP BY ALL
)
SELECT person_id,
       coalesce(list(genre ORDER BY n DESC, genre) FILTER (n > 0), []) AS genres,
       coalesce(list(n ORDER BY n DESC, genre) FILTER (n > 0), []) AS movie_counts
FROM (SELECT DISTINCT person_id FROM casts) LEFT JOIN counted USING (person_id)
GROUP BY person_id
"""


def city_graph(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate contacts into a city-level graph with volume and reciprocity per city pair.

    Counts distinct contacts, excluding self-loops. Cities are grouped by exact value, and null
    forms its own group.
    """
    city_edges = topology.build_quotient_graph(
        load_film_graph(spark, source), "CONNECTS_TO", "city"
    )
    return city_edges.withColumnsRenamed(
        {"src_group": "src_city", "dst_group": "dst_city"}
    )


CITY_GRAPH_SQL = f"""
WITH {ARCS_CTE}
SELECT a.city AS src_city, b.city AS dst_city, count(*) AS arcs,
       count(DISTINCT there.src) AS senders, count(back.src) AS mutual_arcs,
       count(back.src) / count(*) AS reciprocity
FROM arcs there
JOIN people a ON a.person_id = there.src
JOIN people b ON b.person_id = there.dst
LEFT JOIN arcs back ON back.src = there.dst AND back.dst = there.src
GROUP BY ALL
"""


def edge_delay_percentiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int | float] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of link delivery delay per recipient, in microseconds.

    Duplicate links, dangling links and links with a null ``created_at`` are excluded. The discrete
    percentile is an observed delay; the continuous percentile is interpolated between two delays.
    """
    links = topology.get_valid_edges(
        load_film_graph(spark, source), "CONNECTS_TO", once=True
    )
    delays = links.withColumn(
        "delay", to_micros("received_at") - to_micros("created_at")
    )
    percentiles_df = exact_percentiles(delays, ["dst"], "delay", percentiles)
    return percentiles_df.toDF(
        "dst_id", "per_cent", "link_count", "discrete_micros", "continuous_micros"
    )


EDGE_DELAY_PERCENTILES_SQL = f"""
WITH {CONTACTS_CTE}, receivers AS (
    SELECT dst_id, count(*) AS n,
           list_sort(list(epoch_us(received_at) - epoch_us(created_at))) AS delays
    FROM contacts WHERE created_at IS NOT NULL GROUP BY dst_id
), placed AS (
    SELECT *, 100 + (n - 1) * per_cent AS hundredths,
           delays[hundredths // 100] AS below, delays[(hundredths + 99) // 100] AS above
    FROM receivers, (SELECT unnest([50, 90, 99]) AS per_cent)
)
SELECT dst_id, per_cent, n AS link_count, delays[(n * per_cent + 99) // 100] AS discrete_micros,
       (100 * below::HUGEINT + (above - below) * (hundredths % 100)) / 100 AS continuous_micros
FROM placed
"""
