"""Jobs that scan, filter and project vertices, edges and their properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from edgewise.jobs.film_sql import EDGES_CTE, iso_timestamp_sql
from edgewise.operators import json_properties
from edgewise.plans.frames import union_all
from edgewise.sources.films import CAPTION, load_film_graph
from edgewise.sources.tables import Source, open_tables


def vertex_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vertex as a record with its id, labels and main properties.

    Properties not defined for a label are null. Integers are 64-bit and timestamps are ISO 8601
    strings, so the records can be passed downstream without conversion.
    """
    properties = (
        "name",
        "age",
        "city",
        "created_at",
        "title",
        "release_year",
        "genres",
    )
    return load_film_graph(spark, source).V().elements(*properties)


VERTEX_SCAN_SQL = f"""
SELECT id, [label] AS labels, {{
    name: name, age: age::BIGINT, city: city, created_at: {iso_timestamp_sql("created_at")},
    title: title, release_year: release_year::BIGINT, genres: genres
}} AS properties
FROM (
    SELECT 'Person:' || person_id AS id, 'Person' AS label, * FROM people
    UNION ALL BY NAME
    SELECT 'Movie:' || movie_id AS id, 'Movie' AS label, * FROM movies
)
"""


def edge_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return every edge row with its id, type, endpoint ids and main properties.

    Edges are not joined to vertices; duplicate, parallel and dangling edges are all included.
    """
    properties = ("role_name", "credit_year", "weight", "channel")
    edges = load_film_graph(spark, source).edges()
    return edges.selectExpr(
        "id", "type AS edge_type", "start_id", "end_id", *properties
    )


EDGE_SCAN_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"


def has_property(spark: SparkSession, source: Source) -> DataFrame:
    """Run label and property filters, including ones with mismatched types or unknown names.

    An array matches if it contains the value, and numbers are compared by value. The last three
    filters compare a string with a number or reference an unknown property or label; they return no
    rows instead of failing.
    """
    graph = load_film_graph(spark, source)
    vertices = graph.V()
    filters = [
        vertices.has_label("Person").has("city", "Ostrequay"),
        vertices.has("genres", "noir"),
        graph.E(labels=["ACTED_IN", "DIRECTED"]).has("credit_year", 2020.0),
        vertices.has("age", "30"),
        vertices.has("colour", "red"),
        vertices.has_label("Studio"),
    ]
    return union_all(
        matches.project(filter_no=lit(filter_no), id="id")
        for filter_no, matches in enumerate(filters, start=1)
    )


HAS_PROPERTY_SQL = """
SELECT 1 AS filter_no, 'Person:' || person_id AS id FROM people WHERE city = 'Ostrequay'
UNION ALL
SELECT 2, 'Movie:' || movie_id FROM movies WHERE list_contains(genres, 'noir')
UNION ALL
SELECT 3, 'ACTED_IN:Person:' || credit_id FROM acting_credits
WHERE credit_year = 2020 AND person_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL
SELECT 3, 'DIRECTED:Person:' || credit_id FROM directing_credits
WHERE credit_year = 2020 AND person_id IS NOT NULL AND movie_id IS NOT NULL
"""


def predicate_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Filter people by range, membership, prefix and negation using three-valued logic.

    Rows whose predicate evaluates to null are dropped. A person with a null account type is
    excluded, while one with a null age can still match on name.
    """
    in_big_city = col("city").isin("Velmarrow", "Ostrequay", "Drunhollow")
    is_young_urban = col("age").between(25, 40) & in_big_city
    is_early_dr_account = col("name").startswith("Dr") & expr(
        "created_at < TIMESTAMP_NTZ '2022-01-01'"
    )
    is_promoter = col("account_type") == "promoter"
    people = load_film_graph(spark, source).V(labels=["Person"])
    matches = people.where((is_young_urban | is_early_dr_account) & ~is_promoter)
    return matches.project(person_id="key", name="name", age="age", city="city")


PREDICATE_FILTER_SQL = """
SELECT person_id, name, age, city FROM people
WHERE (age BETWEEN 25 AND 40 AND city IN ('Velmarrow', 'Ostrequay', 'Drunhollow')
       OR starts_with(name, 'Dr') AND created_at < '2022-01-01')
  AND NOT account_type = 'promoter'
"""


def limit_vertices(spark: SparkSession, source: Source, count: int = 500) -> DataFrame:
    """Preview up to ``count`` arbitrary vertices; ``taken`` is the number of rows returned.

    A count of 1 returns only the first result, like ``Traversal.first``.
    """
    preview = load_film_graph(spark, source).V().limit(count)
    return preview.project("id", caption=CAPTION, taken="count(1) OVER ()")


def property_values(
    spark: SparkSession,
    source: Source,
    properties: Sequence[str] = ("name", "aliases", "genres"),
) -> DataFrame:
    """Return each vertex's values for the given properties, with one row per array element.

    Nulls and missing properties are skipped; duplicate array elements are preserved.
    """
    property_rows = load_film_graph(spark, source).V().properties(*properties).rows
    return property_rows.selectExpr("id", "property", "text_value AS property_value")


PROPERTY_VALUES_SQL = """
SELECT * FROM (
    SELECT 'Person:' || person_id AS id, 'name' AS property, name AS property_value FROM people
    UNION ALL SELECT 'Person:' || person_id, 'aliases', unnest(aliases) FROM people
    UNION ALL SELECT 'Movie:' || movie_id, 'genres', unnest(genres) FROM movies
) WHERE property_value IS NOT NULL
"""


def property_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List every property value of every vertex with its type.

    This long format has the same schema for any graph. Ratings are in ``double_value`` and all
    other values are strings. Arrays are exploded into one row per non-null element.
    """
    return load_film_graph(spark, source).V().properties().rows


PROPERTY_LISTING_SQL = f"""
WITH p AS (SELECT 'Person:' || person_id AS id, * FROM people),
m AS (SELECT 'Movie:' || movie_id AS id, * FROM movies),
listed (id, property, value_type, text_value, double_value) AS (
    SELECT id, 'rating', 'double', NULL, rating FROM m
    UNION ALL SELECT id, 'title', 'string', title, NULL FROM m
    UNION ALL SELECT id, 'release_year', 'integer', release_year::TEXT, NULL FROM m
    UNION ALL SELECT id, 'genres', 'string', unnest(genres), NULL FROM m
    UNION ALL SELECT id, 'synopsis', 'string', synopsis, NULL FROM m
    UNION ALL SELECT id, 'name', 'string', name, NULL FROM p
    UNION ALL SELECT id, 'age', 'integer', age::TEXT, NULL FROM p
    UNION ALL SELECT id, 'city', 'string', city, NULL FROM p
    UNION ALL SELECT id, 'account_type', 'string', account_type, NULL FROM p
    UNION ALL SELECT id, 'verified', 'boolean', verified::TEXT, NULL FROM p
    UNION ALL SELECT id, 'aliases', 'string', unnest(aliases), NULL FROM p
    UNION ALL SELECT id, 'created_at', 'timestamp', {iso_timestamp_sql("created_at")}, NULL FROM p
    UNION ALL SELECT id, 'profile', 'string', profile, NULL FROM p
)
SELECT * FROM listed WHERE text_value IS NOT NULL OR double_value IS NOT NULL
"""


def property_group_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each city, genre and link channel occurs.

    Values are compared exactly, which exposes case and whitespace variants. Nulls are excluded.
    """
    graph = load_film_graph(spark, source)
    traversals = {
        "city": graph.V(),
        "genres": graph.V(),
        "channel": graph.E(labels=["CONNECTS_TO"]),
    }
    return union_all(
        traversal.group_count(name).rows.selectExpr(
            f"'{name}' AS property", "value AS property_value", "count AS occurrences"
        )
        for name, traversal in traversals.items()
    )


PROPERTY_GROUP_COUNTS_SQL = """
SELECT property, property_value, count(*) AS occurrences FROM (
    SELECT 'city' AS property, city AS property_value FROM people
    UNION ALL SELECT 'genres', unnest(genres) FROM movies
    UNION ALL SELECT 'channel', channel FROM links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
) WHERE property_value IS NOT NULL
GROUP BY ALL
"""


def json_property_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each person's JSON profile into one typed row per member.

    Integers keep full precision and numeric strings remain strings. A profile that isn't a valid
    JSON object produces no rows.
    """
    people = open_tables(spark, source).spread("people", "person_id")
    return json_properties.explode_json_members(people, "person_id", "profile")


def json_property_schema(spark: SparkSession, source: Source) -> DataFrame:
    """List every nested path and type in the JSON profiles, with the number of people that have it.

    Shows which semi-structured properties are consistent enough to promote to columns. Paths look
    like ``$.device.kind`` or ``$.topics[]``.
    """
    people = open_tables(spark, source).spread("people", "person_id")
    return json_properties.count_json_paths(people, "profile").withColumnRenamed(
        "count", "vertices"
    )
