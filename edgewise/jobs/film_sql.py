"""Common table expressions shared by the jobs' SQL statements."""

VERTICES_CTE = """vertices AS (
    SELECT 'Person:' || person_id AS id, 'Person' AS label, name AS caption FROM people
    UNION ALL SELECT 'Movie:' || movie_id, 'Movie', title FROM movies
)"""

EDGES_CTE = """edge_rows AS (
    SELECT 'ACTED_IN:Person:' || credit_id AS id, 'ACTED_IN' AS edge_type,
           'Person:' || person_id AS start_id, 'Movie:' || movie_id AS end_id,
           role_name, credit_year, NULL::INT AS weight, NULL::TEXT AS channel
    FROM acting_credits
    UNION ALL
    SELECT 'DIRECTED:Person:' || credit_id, 'DIRECTED',
           'Person:' || person_id, 'Movie:' || movie_id, NULL, credit_year, NULL, NULL
    FROM directing_credits
    UNION ALL
    SELECT 'CONNECTS_TO:Person:' || link_id, 'CONNECTS_TO',
           'Person:' || src_id, 'Person:' || dst_id, NULL, NULL, weight, channel
    FROM links
    UNION ALL
    SELECT 'SEQUEL_OF:Movie:' || movie_id, 'SEQUEL_OF',
           'Movie:' || movie_id, 'Movie:' || sequel_of, NULL, NULL, NULL, NULL
    FROM movies WHERE sequel_of IS NOT NULL
), edges AS (SELECT * FROM edge_rows WHERE start_id IS NOT NULL AND end_id IS NOT NULL)"""

GRAPH_CTE = f"""{VERTICES_CTE}, {EDGES_CTE}, attached AS (
    SELECT * FROM edges
    WHERE start_id IN (SELECT id FROM vertices) AND end_id IN (SELECT id FROM vertices)
)"""

CONTACTS_CTE = """contacts AS (
    SELECT DISTINCT * FROM links
    WHERE src_id IN (SELECT person_id FROM people) AND dst_id IN (SELECT person_id FROM people)
)"""

ARCS_CTE = f"""{CONTACTS_CTE},
arcs AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM contacts WHERE src_id <> dst_id)"""

NEIGHBOURS_CTE = f"{ARCS_CTE}, neighbours AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs)"

CASTS_CTE = """casts AS (
    SELECT DISTINCT person_id, movie_id, release_year, genres
    FROM acting_credits JOIN people USING (person_id) JOIN movies USING (movie_id)
)"""


def json_object_sql(text_expr: str) -> str:
    """Build SQL that casts ``text_expr`` to JSON, returning null unless it is a valid object."""
    return f"if(try(json_type({text_expr})) = 'OBJECT', {text_expr}, NULL)::JSON"


def iso_timestamp_sql(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def normalize_text_sql(text_expr: str) -> str:
    """Build SQL that trims spaces from ``text_expr`` and lowercases its ASCII letters."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({text_expr}, ' '), '{letters}', '{letters.lower()}')"
