"""Graph traversal and pattern matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from edgewise.algorithms.multiway import find_cliques
from edgewise.functions.values import finite_or_null
from edgewise.jobs.film_sql import CONTACTS_CTE, GRAPH_CTE, NEIGHBOURS_CTE
from edgewise.jobs.storage import STABLE_EDGE_IDS_SQL
from edgewise.operators.overlap import join_common_members
from edgewise.operators.pattern import Pattern
from edgewise.operators.topology import get_undirected_pairs
from edgewise.plans.frames import union_all
from edgewise.sources.films import CAPTION, load_film_graph
from edgewise.sources.tables import Source
from edgewise.sources.trade import trade_graph


def triplets(spark: SparkSession, source: Source) -> DataFrame:
    """Return every link with the name and city of the people at both endpoints.

    Dangling links are dropped; duplicate rows are preserved.
    """
    return (
        load_film_graph(spark, source)
        .match("a", "Person")
        .out("CONNECTS_TO", "b", edge="link")
        .select(
            "link.key AS link_id",
            "a.key AS src_id",
            "a.name AS src_name",
            "a.city AS src_city",
            "b.key AS dst_id",
            "b.name AS dst_name",
            "b.city AS dst_city",
            "link.weight",
        )
    )


TRIPLETS_SQL = """
SELECT link_id, src_id, a.name AS src_name, a.city AS src_city,
       dst_id, b.name AS dst_name, b.city AS dst_city, weight
FROM links JOIN people a ON a.person_id = src_id JOIN people b ON b.person_id = dst_id
"""


def path_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the paths from verified people to their movies and on to those movies' directors.

    Each path of zero, one or two edges is an array of segments. A segment follows the traversal
    direction, while its relationship keeps the stored direction.
    """
    return union_all(
        pattern.paths() for pattern in _build_director_patterns(spark, source)
    )


PATH_SEGMENTS_SQL = """
WITH credits AS (
    SELECT type, verified, 'Person:' || person_id AS person, 'Movie:' || movie_id AS movie, {
        id: type || ':Person:' || credit_id, type: type, startNodeId: person, endNodeId: movie
    } AS relationship
    FROM (
        SELECT 'ACTED_IN' AS type, credit_id, person_id, movie_id FROM acting_credits
        UNION ALL SELECT 'DIRECTED', credit_id, person_id, movie_id FROM directing_credits
    ) JOIN people USING (person_id) JOIN movies USING (movie_id)
), there AS (
    SELECT person, movie, {start: person, relationship: relationship, "end": movie} AS segment
    FROM credits WHERE type = 'ACTED_IN' AND verified
), back AS (
    SELECT movie, {start: movie, relationship: relationship, "end": person} AS segment
    FROM credits WHERE type = 'DIRECTED'
)
SELECT person AS start_id, 1 AS hops, [segment] AS segments FROM there
UNION ALL SELECT person, 2, [there.segment, back.segment] FROM there JOIN back USING (movie)
UNION ALL SELECT 'Person:' || person_id, 0, [] FROM people WHERE verified
"""


def path_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the paths of ``path_segments`` with full node and relationship records instead of ids.

    Clients can display these paths without further lookups. Integers are exact, timestamps are ISO
    strings, and missing properties are null.
    """
    return union_all(
        pattern.paths(whole=True) for pattern in _build_director_patterns(spark, source)
    )


def _build_director_patterns(spark: SparkSession, source: Source) -> list[Pattern]:
    actor = (
        load_film_graph(spark, source).match("actor", "Person").where("actor.verified")
    )
    movie = actor.out("ACTED_IN", "movie")
    return [actor, movie, movie.in_("DIRECTED", "director")]


def purchase_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return every path from a customer through an order to a part, with stable edge ids.

    Each order line produces its own path, even if an order has several lines for the same part.
    """
    customer = trade_graph(spark, source, line_ids=True).match("customer", "Customer")
    paths = customer.out("PLACED", "purchase").out("CONTAINS", "part").paths()
    ids = paths.select("start_id", "segments.relationship.id", "segments.end")
    return ids.toDF("start_id", "edge_ids", "ends")


PURCHASE_PATHS_SQL = f"""
SELECT 'Customer:' || c_custkey AS start_id,
       ['PLACED:Customer:' || o_orderkey, edge_id] AS edge_ids, [line.start_id, end_id] AS ends
FROM customer
JOIN orders ON o_custkey = c_custkey
JOIN ({STABLE_EDGE_IDS_SQL}) line ON line.start_id = 'Order:' || o_orderkey
JOIN part ON end_id = 'Part:' || p_partkey
"""


def neighbour_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Expand verified people and 2020 movies by one hop, in both directions over all edge types.

    Returns one row per incident edge row and direction, excluding dangling edges, so a self-loop
    produces two rows.
    """
    return (
        load_film_graph(spark, source)
        .V()
        .where("verified OR release_year = 2020")
        .keep(origin="id")
        .both_e()
        .keep(direction="_direction", edge_id="id")
        .other_v()
        .project(
            start_id="origin",
            direction="direction",
            edge_id="edge_id",
            neighbour_id="id",
            caption=CAPTION,
        )
    )


NEIGHBOUR_HOPS_SQL = f"""
WITH {GRAPH_CTE}, steps AS (
    SELECT start_id, 'out' AS direction, id AS edge_id, end_id AS neighbour_id FROM attached
    UNION ALL SELECT end_id, 'in', id, start_id FROM attached
)
SELECT steps.*, caption FROM steps JOIN vertices ON id = neighbour_id
WHERE start_id IN (
    SELECT 'Person:' || person_id FROM people WHERE verified
    UNION ALL SELECT 'Movie:' || movie_id FROM movies WHERE release_year = 2020
)
"""


def pattern_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the ``BUILDING`` segment's recent bulk orders of small parts by region and brand.

    The pattern spans four edges from region to part, with predicates on vertices and on the order
    line. Revenue excludes non-finite prices.
    """
    matches = (
        trade_graph(spark, source)
        .match("customer", "Customer")
        .out("IN_NATION", "nation")
        .out("IN_REGION", "region")
        .at("customer")
        .out("PLACED", "purchase")
        .out("CONTAINS", "part", edge="line")
        .where("customer.mktsegment = 'BUILDING'")
        .where("purchase.orderdate >= TIMESTAMP_NTZ '1998-01-01'")
        .where("line.quantity >= 10 AND NOT isnan(line.quantity) AND part.size <= 25")
    )
    return matches.rows.groupBy(expr("region.name AS region_name"), "part.brand").agg(
        count("*").alias("matches"),
        count_distinct("customer.key").alias("customers"),
        F.sum(finite_or_null("line.extendedprice")).alias("revenue"),
    )


PATTERN_CHAIN_SQL = """
SELECT r_name AS region_name, p_brand AS brand, count(*) AS matches,
       count(DISTINCT c_custkey) AS customers,
       sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue
FROM region
JOIN nation ON n_regionkey = r_regionkey
JOIN customer ON c_nationkey = n_nationkey
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
JOIN part ON p_partkey = l_partkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate >= '1998-01-01'
  AND l_quantity >= 10 AND NOT isnan(l_quantity) AND p_size <= 25
GROUP BY ALL
"""


def pattern_diamond(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines whose customer and supplier are in the same nation, grouped by nation.

    Both paths from an order must end at the same nation, which makes the pattern cyclic.
    """
    matches = (
        trade_graph(spark, source)
        .match("nation", "Nation")
        .in_("IN_NATION", "customer", label="Customer")
        .out("PLACED", "purchase")
        .out("FULFILLED_BY", "supplier")
        .out("IN_NATION", "nation")
    )
    nation_cols = (expr("nation.key AS nation_key"), expr("nation.name AS nation_name"))
    return matches.rows.groupBy(*nation_cols).agg(
        count("*").alias("matches"),
        count_distinct("purchase.key").alias("order_count"),
        count_distinct("supplier.key").alias("supplier_count"),
    )


PATTERN_DIAMOND_SQL = """
SELECT n_nationkey::BIGINT AS nation_key, n_name AS nation_name, count(*) AS matches,
       count(DISTINCT o_orderkey) AS order_count, count(DISTINCT s_suppkey) AS supplier_count
FROM nation
JOIN customer ON c_nationkey = n_nationkey
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
JOIN supplier ON s_suppkey = l_suppkey AND s_nationkey = n_nationkey
GROUP BY ALL
"""


def optional_match(spark: SparkSession, source: Source) -> DataFrame:
    """Left join every movie to its directors aged 40 or over.

    A movie has one row per matching credit, or one row with null director columns if none match.
    """
    return (
        load_film_graph(spark, source)
        .match("movie", "Movie")
        .optional(
            lambda movie: movie.in_("DIRECTED", "who", edge="credit").where(
                "who.age >= 40"
            )
        )
        .select(
            "movie.key AS movie_id",
            "credit.key AS credit_id",
            "movie.title",
            "who.key AS director_id",
            "who.name AS director_name",
        )
    )


OPTIONAL_MATCH_SQL = """
SELECT movie_id, credit_id, title, person_id AS director_id, name AS director_name
FROM movies
LEFT JOIN (FROM directing_credits JOIN people USING (person_id) WHERE age >= 40) USING (movie_id)
"""


def pattern_exists(spark: SparkSession, source: Source) -> DataFrame:
    """Find people who acted in a drama but never directed a movie or contacted a verified person.

    Each person appears once, regardless of how many edges match. Dangling edges are ignored in all
    existence checks.
    """
    return (
        load_film_graph(spark, source)
        .match("person", "Person")
        .exists(
            lambda p: p.out("ACTED_IN", "movie").where(
                "array_contains(movie.genres, 'drama')"
            )
        )
        .not_exists(lambda p: p.out("DIRECTED", "movie"))
        .not_exists(lambda p: p.out("CONNECTS_TO", "other").where("other.verified"))
        .select("person.key AS person_id", "person.name")
    )


PATTERN_EXISTS_SQL = """
SELECT person_id, name FROM people p
WHERE EXISTS (
    FROM acting_credits c JOIN movies USING (movie_id)
    WHERE c.person_id = p.person_id AND list_contains(genres, 'drama')
) AND NOT EXISTS (
    FROM directing_credits c JOIN movies USING (movie_id) WHERE c.person_id = p.person_id
) AND NOT EXISTS (
    FROM links JOIN people o ON o.person_id = dst_id WHERE src_id = p.person_id AND o.verified
)
"""


def union_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Union the actors and directors of recent movies, with and without deduplication.

    The ``variant`` column identifies each result. The distinct variant deduplicates on name and
    title, treating nulls as equal and merging different people with the same name.
    """
    person = load_film_graph(spark, source).match("person", "Person")
    matches = union_all(
        person.out(edge_type, "movie")
        .where("movie.release_year >= 2020")
        .select("person.name", "movie.title")
        for edge_type in ("ACTED_IN", "DIRECTED")
    )
    variants = {"all": matches, "distinct": matches.distinct()}
    return union_all(
        df.selectExpr(f"'{name}' AS variant", "*") for name, df in variants.items()
    )


UNION_MATCHES_SQL = """
WITH matches AS (
    SELECT name, title
    FROM (FROM acting_credits UNION ALL BY NAME FROM directing_credits)
    JOIN people USING (person_id) JOIN movies USING (movie_id)
    WHERE release_year >= 2020
)
SELECT 'all' AS variant, * FROM matches UNION ALL SELECT DISTINCT 'distinct', * FROM matches
"""


def pattern_any_direction(spark: SparkSession, source: Source) -> DataFrame:
    """Count the contact pattern matches among each movie's cast and crew.

    A match is two distinct acting or directing credits and a link between their people, in either
    direction. Credits and links are aggregated before the join to avoid self-joining a large cast.
    """
    person = load_film_graph(spark, source).match("a", "Person", repeats=False)
    credits = person.out(["ACTED_IN", "DIRECTED"], "m").select(
        "a.key AS owner", "m.key AS member"
    )
    contacts = (
        person.both("CONNECTS_TO", "b").where("a.key <= b.key").select("a.key", "b.key")
    )
    pairs = contacts.toDF("owner_a", "owner_b").groupBy("owner_a", "owner_b")
    shared_movies = join_common_members(
        pairs.agg(count("*").alias("links")), credits.groupBy("owner", "member").count()
    )
    # Count ordered credit pairs. For self-loops, exclude pairing a credit with itself.
    pair_count_expr = "count * if(owner_a = owner_b, count - 1, 2 * other_count)"
    return (
        shared_movies.selectExpr("*", f"links * {pair_count_expr} AS matches")
        .where("matches > 0")
        .selectExpr("*", "posexplode(array(owner_a, owner_b)) AS (side, person)")
        .groupBy(col("member").alias("movie_id"))
        .agg(
            expr("sum(matches * side) AS matches"),
            expr("count(DISTINCT person) AS person_count"),
            expr("sum(links * side) AS link_count"),
        )
    )


PATTERN_ANY_DIRECTION_SQL = f"""
WITH {CONTACTS_CTE}, credits AS (
    SELECT 'acted' || credit_id AS credit, person_id, movie_id FROM acting_credits
    UNION ALL SELECT 'directed' || credit_id, person_id, movie_id FROM directing_credits
), either_way AS (
    SELECT link_id, src_id AS a, dst_id AS b FROM contacts
    UNION SELECT link_id, dst_id, src_id FROM contacts
)
SELECT movie_id, count(*) AS matches, count(DISTINCT a) AS person_count,
       count(DISTINCT link_id) AS link_count
FROM movies JOIN credits r USING (movie_id) JOIN credits s USING (movie_id)
JOIN either_way ON a = r.person_id AND b = s.person_id
WHERE r.credit <> s.credit
GROUP BY movie_id
"""


def four_cliques(spark: SparkSession, source: Source) -> DataFrame:
    """Find all 4-cliques in the contact graph.

    Links are treated as undirected. Each clique is returned once, with its members sorted by key,
    even if it is part of a larger clique.
    """
    cliques = find_cliques(
        get_undirected_pairs(load_film_graph(spark, source), "CONNECTS_TO"), 4
    )
    return cliques.selectExpr(
        *(f"members[{i}] AS person_{name}" for i, name in enumerate("abcd"))
    )


FOUR_CLIQUES_SQL = f"""
WITH {NEIGHBOURS_CTE}, rising AS (FROM neighbours WHERE src < dst), triangles AS (
    SELECT ab.src AS a, ab.dst AS b, bc.dst AS c
    FROM rising ab JOIN rising bc ON bc.src = ab.dst
    JOIN rising ac ON ac.src = ab.src AND ac.dst = bc.dst
)
SELECT a AS person_a, b AS person_b, one.c AS person_c, other.c AS person_d
FROM triangles one JOIN triangles other USING (a, b) JOIN rising ON src = one.c AND dst = other.c
"""
