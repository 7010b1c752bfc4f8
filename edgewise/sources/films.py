"""The graph of a film community: people, movies, credits and the links between people."""

from __future__ import annotations

from pyspark.sql import SparkSession

from edgewise.graph import PropertyGraph
from edgewise.operators.changes import ChangeFeed
from edgewise.sources.mapping import EdgeSource, End, GraphMapping, VertexSource
from edgewise.sources.tables import Source, open_tables

FILM_SCHEMAS = {
    "people": (
        "person_id bigint, name string, age int, city string, account_type string,"
        " verified boolean, aliases array<string>, created_at timestamp_ntz, profile string"
    ),
    "movies": (
        "movie_id bigint, title string, release_year int, genres array<string>, rating double,"
        " sequel_of bigint, synopsis string"
    ),
    "acting_credits": (
        "credit_id bigint, person_id bigint, movie_id bigint, role_name string, credit_year int"
    ),
    "directing_credits": "credit_id bigint, person_id bigint, movie_id bigint, credit_year int",
    "links": (
        "link_id bigint, src_id bigint, dst_id bigint, weight int, channel string,"
        " created_at timestamp_ntz, received_at timestamp_ntz, note string"
    ),
    "person_changes": (
        "change_id bigint, person_id bigint, change_type string, changed_at timestamp_ntz,"
        " received_at timestamp_ntz, name string, age int, city string"
    ),
}

FILMS = GraphMapping(
    "films",
    vertices=[
        VertexSource(
            "Person",
            "people",
            "person_id",
            [
                "name",
                "age",
                "city",
                "account_type",
                "verified",
                "aliases",
                "created_at",
                "profile",
            ],
        ),
        VertexSource(
            "Movie",
            "movies",
            "movie_id",
            ["title", "release_year", "genres", "rating", "synopsis"],
        ),
    ],
    edges=[
        EdgeSource(
            "ACTED_IN",
            "acting_credits",
            End("Person", "person_id"),
            End("Movie", "movie_id"),
            key="credit_id",
            properties=["role_name", "credit_year"],
        ),
        EdgeSource(
            "DIRECTED",
            "directing_credits",
            End("Person", "person_id"),
            End("Movie", "movie_id"),
            key="credit_id",
            properties=["credit_year"],
        ),
        EdgeSource(
            "CONNECTS_TO",
            "links",
            End("Person", "src_id"),
            End("Person", "dst_id"),
            key="link_id",
            properties=["weight", "channel", "created_at", "received_at", "note"],
            repeats=True,
        ),
        EdgeSource(
            "SEQUEL_OF",
            "movies",
            End("Movie", "movie_id"),
            End("Movie", "sequel_of"),
            key="movie_id",
        ),
    ],
)

PERSON_FEED = ChangeFeed("person_id", ("name", "age", "city"))

# SQL expression for the display name of a Person or Movie vertex.
CAPTION = "coalesce(name, title)"


def load_film_graph(spark: SparkSession, source: Source) -> PropertyGraph:
    """Load the film graph from a directory or database. Tables are opened lazily on first use."""
    return PropertyGraph(FILMS, open_tables(spark, source))
