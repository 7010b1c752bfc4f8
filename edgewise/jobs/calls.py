"""Jobs that validate and execute graph queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit

from edgewise.functions import json
from edgewise.graph import PropertyGraph
from edgewise.jobs.film_sql import EDGES_CTE, VERTICES_CTE, json_object_sql
from edgewise.operators import answers, calls
from edgewise.operators.queries import run_query
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join
from edgewise.sources.films import CAPTION, load_film_graph
from edgewise.sources.store import Output, Store, write_output_table
from edgewise.sources.tables import Source, open_tables, create_local_df

_CALLS_CTE = f"calls AS (SELECT DISTINCT *, {json_object_sql('parameters')} AS given FROM query_calls)"

# Supported query templates whose responses include the result records.
_MOVIES_BY_ACTOR_QUERY = (
    "MATCH (p:Person {name: $name})-[:ACTED_IN]->(m:Movie) RETURN m.title"
)
_CONTACTS_QUERY_PATTERN = (
    r"g\.V\('([A-Za-z0-9:]+)'\)\.out\('CONNECTS_TO'\)\.limit\(([0-9]{1,9})\)"
)
_MIN_RATING_QUERY_PATTERN = (
    r"MATCH \(m:Movie\) WHERE m\.rating >= ([0-9]+(?:\.[0-9]+)?)"
    r" RETURN m\.title AS ([A-Za-z]+) LIMIT ([0-9]{1,9})"
)


def run_graph_query(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    city: str = "Velmarrow",
    since: int = 2005,
) -> DataFrame:
    """Query the roles played by people from ``city`` in movies released in or after ``since``.

    Writes JSON ``data`` and ``metadata`` through the generic ``run_query``. If the query fails, the
    result is empty and the error is recorded in the metadata.
    """
    result = run_query(
        load_film_graph(spark, source),
        _query_roles,
        {"city": city, "since": since},
        output,
    )
    schema = "credit_id bigint, name string, role_name string, title string"
    roles_df = result.data if result.ok else create_local_df(spark, [], schema)
    return roles_df.withColumn(
        "row_count", lit(result.metadata["row_count"]).cast("bigint")
    )


def _query_roles(graph: PropertyGraph, city: str, since: int) -> DataFrame:
    return (
        graph.match("person", "Person")
        .out("ACTED_IN", "movie", edge="credit")
        .where((col("person.city") == city) & (col("movie.release_year") >= since))
        .select(
            "credit.key AS credit_id", "person.name", "credit.role_name", "movie.title"
        )
    )


RUN_GRAPH_QUERY_SQL = """
SELECT credit_id, name, role_name, title, count(*) OVER () AS row_count
FROM acting_credits JOIN people USING (person_id) JOIN movies USING (movie_id)
WHERE city = 'Velmarrow' AND release_year >= 2005
"""


def directors_on_screen(
    spark: SparkSession, source: Source, since: int = 2005
) -> DataFrame:
    """Find people who acted in movies they directed, using parameterised SQL on the graph's views.

    Counts each person's matching movies released in or after ``since``.
    """
    query = """
        SELECT Person.id, name, count(1) AS movies, max(release_year) AS last_year
        FROM (SELECT src, dst FROM DIRECTED INTERSECT SELECT src, dst FROM ACTED_IN)
        JOIN Person ON Person.key = src
        JOIN Movie ON Movie.key = dst
        WHERE release_year >= :since
        GROUP BY ALL
    """
    return load_film_graph(spark, source).sql(query, {"since": since})


DIRECTORS_ON_SCREEN_SQL = """
SELECT 'Person:' || person_id AS id, name, count(DISTINCT movie_id) AS movies,
       max(release_year) AS last_year
FROM directing_credits JOIN acting_credits USING (person_id, movie_id)
JOIN people USING (person_id) JOIN movies USING (movie_id)
WHERE release_year >= 2005
GROUP BY ALL
"""


def answer_pattern_calls(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Execute all logged movies-by-actor queries and write JSON response ``envelopes``.

    Names are matched exactly, and titles are aggregated once per distinct name. A call that is
    missing the ``name`` parameter fails without affecting other calls.
    """
    start_time = time.monotonic()
    graph = load_film_graph(spark, source)
    calls_df = graph.tables["query_calls"].where("query_language = 'cypher'")
    calls_df = calls_df.where(col("query_text") == _MOVIES_BY_ACTOR_QUERY).select(
        "call_id", "parameters"
    )
    name_param = json.member("given", "name")
    requests_df = stage(
        json.with_json_object(calls_df.distinct(), "given", "parameters").select(
            "call_id",
            name_param.isNull().alias("failed"),
            json.as_string(name_param).alias("name"),
        )
    )
    actors = graph.V(labels=["Person"]).having("name", requests_df).keep(who="name")
    titles_df = actors.out("ACTED_IN").group(
        "who", data="collect_list(struct(title AS `m.title`))"
    )
    titles_expr = "if(failed, NULL, array_sort(coalesce(data.`m.title`, array())))"
    result_df = skew_safe_join(
        requests_df, titles_df.withColumnRenamed("who", "name"), "name", "left"
    ).selectExpr(
        "call_id",
        "failed",
        f"{titles_expr} AS titles",
        f"bigint(array_size({titles_expr})) AS row_count",
    )
    with Store(spark, output).commit() as txn:
        result_df = txn.replace("answers", result_df)
        responses_df = result_df.selectExpr(
            "call_id",
            "transform(titles, title -> struct(title AS `m.title`)) AS data",
            "row_count",
            "if(failed, 'The parameter name is missing', NULL) AS error",
            "if(failed, 'MissingParameter', NULL) AS error_type",
        )
        answers.write_envelopes(txn, responses_df, start_time)
    return result_df


def answer_hop_calls(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Execute all logged one-hop contact queries and write JSON response ``envelopes``.

    Each call returns the links with the smallest keys, up to its limit. Duplicate and dangling
    links are dropped. An unknown person ID yields an empty result.
    """
    start_time = time.monotonic()
    graph = load_film_graph(spark, source)
    calls_df = graph.tables["query_calls"]
    capture_types = {"id": "string", "most": "long"}
    requests_df = stage(
        answers.parse_matching_calls(
            calls_df, "gremlin", _CONTACTS_QUERY_PATTERN, **capture_types
        )
    )
    src_df = graph.find(requests_df, graph.vertex_sources("Person"))
    src_df = stage(src_df.selectExpr("call_id", "most", "key AS src"))
    links_df = skew_safe_join(
        graph.edges("CONNECTS_TO"), src_df.select("src").distinct(), "src", "left_semi"
    )
    people_df = graph.vertices("Person").selectExpr("key AS dst", "name")
    matches_df = links_df.select("key", "src", "dst").distinct().join(people_df, "dst")
    result_df = answers.top_n_by_key(src_df, matches_df, "src", order="key").selectExpr(
        "call_id", "slot", "key AS link_id", "dst AS neighbour_id", "name", "row_count"
    )
    with Store(spark, output).commit() as txn:
        result_df = txn.replace("records", result_df)
        record = expr(
            "struct(concat('Person:', neighbour_id) AS id, 'Person' AS label, name)"
        )
        answers.write_paged_envelopes(
            txn, requests_df, result_df.withColumn("record", record), start_time
        )
    return result_df


def answer_range_calls(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Execute all logged minimum-rating movie queries and write JSON response ``envelopes``.

    Each call returns the top-rated movies at or above its threshold, up to its limit, under the
    requested column alias. Null and NaN ratings never match.
    """
    start_time = time.monotonic()
    graph = load_film_graph(spark, source)
    capture_types = {"bound": "double", "column_name": "string", "most": "long"}
    calls_df = graph.tables["query_calls"]
    requests_df = answers.parse_matching_calls(
        calls_df, "cypher", _MIN_RATING_QUERY_PATTERN, **capture_types
    )
    movies_df = graph.vertices("Movie").selectExpr("key AS movie_id", "title", "rating")
    result_df = answers.top_n_at_least(
        requests_df, movies_df, "rating", order="movie_id"
    ).select(
        "call_id", "slot", "column_name", "movie_id", "title", "rating", "row_count"
    )
    with Store(spark, output).commit() as txn:
        result_df = txn.replace("records", result_df)
        record = create_map("column_name", "title")
        answers.write_paged_envelopes(
            txn, requests_df, result_df.withColumn("record", record), start_time
        )
    return result_df


def screen_query_calls(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate calls and route them to the ``gremlin``, ``cypher`` and ``rejected`` tables.

    A call is rejected if its arguments are malformed, or if it is a Gremlin query that doesn't
    start at ``g`` or could execute host-language code. Rejections are also written as JSON
    ``errors``. Duplicate log entries produce a single verdict per call.
    """
    validated_df = calls.validate_calls(open_tables(spark, source)["query_calls"])
    accepted_columns = validated_df.drop("error", "error_type").columns
    table_columns = dict.fromkeys(calls.LANGUAGES, accepted_columns) | {
        "rejected": validated_df.columns
    }
    store = Store(spark, output)
    with store.commit() as txn:
        target_table = expr("if(verdict = 'accepted', query_language, 'rejected')")
        txn.split(validated_df, target_table, table_columns)
        txn.replace("errors", calls.build_error_envelopes(txn.read("rejected")), "json")
    return union_all(
        store.read(t).select("call_id", "verdict", "parameter_count")
        for t in table_columns
    )


SCREEN_QUERY_CALLS_SQL = rf"""
WITH {_CALLS_CTE}
SELECT call_id, CASE
    WHEN query_text IS NULL OR coalesce(query_language, '') NOT IN ('gremlin', 'cypher')
         OR parameters IS NOT NULL AND given IS NULL THEN 'bad_arguments'
    WHEN query_language = 'cypher' THEN 'accepted'
    WHEN NOT regexp_matches(query_text, '^[\t\n\v\f\r\pZ\x{{FEFF}}]*g\.') THEN 'not_traversal'
    WHEN contains(query_text, 'System.') OR contains(query_text, 'java.')
         OR contains(query_text, 'eval(') OR contains(query_text, 'constructor') THEN 'unsafe'
    ELSE 'accepted'
END AS verdict,
if(verdict = 'bad_arguments', NULL, coalesce(list_unique(json_keys(given)), 0))::BIGINT
AS parameter_count
FROM calls
"""


def answer_traversal_calls(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Execute all logged filter-and-count traversals and write the ``answers`` table.

    Reports each call's row count and, for ``count()`` traversals, the count value. A call that is
    missing its parameter fails without affecting other calls.
    """
    graph = load_film_graph(spark, source)
    searchable_properties = ["city", "account_type", "genres"]
    counts_df = calls.answer_count_traversals(
        graph, graph.tables["query_calls"], searchable_properties
    )
    return write_output_table(counts_df, output, "answers").drop("error", "error_type")


ANSWER_TRAVERSAL_CALLS_SQL = rf"""
WITH {_CALLS_CTE}, requests AS (
    SELECT call_id, given, unnest(regexp_extract(
        query_text,
        '^(g)\.V\(\)(?:\.hasLabel\(''([A-Za-z]+)''\))?'
        || '(?:\.has\(''(city|account_type|genres)'',value\))?'
        || '(?:\.limit\(([0-9]{{1,9}})\))?(\.count\(\))?$',
        ['g', 'wanted', 'property', 'most', 'counting']
    ))
    FROM calls WHERE query_language = 'gremlin'
), bound AS (
    SELECT *, property <> '' AND coalesce(json_type(given, '$.value'), 'NULL') = 'NULL' AS failed,
           if(json_type(given, '$.value') = 'VARCHAR', json_extract_string(given, '$.value'), NULL)
           AS value
    FROM requests WHERE g = 'g'
), vertices AS (
    SELECT 'Person' AS label, city, account_type, NULL::TEXT[] AS genres FROM people
    UNION ALL SELECT 'Movie', NULL, NULL, genres FROM movies
), counted AS (
    SELECT *, least(try_cast(most AS BIGINT), (
        SELECT count(*) FROM vertices
        WHERE wanted IN ('', label) AND CASE property
            WHEN '' THEN true WHEN 'city' THEN city = value
            WHEN 'account_type' THEN account_type = value ELSE list_contains(genres, value) END
    )) AS n
    FROM bound
)
SELECT call_id, failed, if(failed, NULL, if(counting = '', n, 1)) AS row_count,
       if(failed OR counting = '', NULL, n) AS count_value
FROM counted
"""


def vertices_by_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the vertices requested by each logged ``g.V(ids)`` call.

    IDs are matched as exact strings and deduplicated per call. Unknown and malformed IDs return
    no rows.
    """
    graph = load_film_graph(spark, source)
    requested_ids_df = calls.extract_requested_ids(
        graph.tables["query_calls"], "g.V(ids)"
    )
    return graph.find(requested_ids_df, graph.mapping.vertices).selectExpr(
        "call_id", "id", "label", f"{CAPTION} AS caption"
    )


_REQUESTED_IDS_CTE = f"""{_CALLS_CTE}, wanted AS (
    SELECT call_id, query_text, unnest(json_extract_string(given, '$.ids[*]')) AS id
    FROM calls WHERE query_language = 'gremlin' AND json_type(given, '$.ids') = 'ARRAY'
)"""

VERTICES_BY_IDS_SQL = f"""
WITH {_REQUESTED_IDS_CTE}, {VERTICES_CTE}
SELECT DISTINCT call_id, id, label, caption FROM wanted JOIN vertices USING (id)
WHERE query_text = 'g.V(ids)'
"""


def edges_by_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the edges requested by each logged ``g.E(ids)`` call.

    Behaves like ``vertices_by_ids``. Dangling edges are included and links are deduplicated.
    """
    graph = load_film_graph(spark, source)
    requested_ids_df = calls.extract_requested_ids(
        graph.tables["query_calls"], "g.E(ids)"
    )
    return graph.find(requested_ids_df, graph.mapping.edges).selectExpr(
        "call_id", "id", "type AS edge_type", "start_id", "end_id"
    )


EDGES_BY_IDS_SQL = f"""
WITH {_REQUESTED_IDS_CTE}, {EDGES_CTE}
SELECT DISTINCT call_id, id, edge_type, start_id, end_id FROM wanted JOIN edges USING (id)
WHERE query_text = 'g.E(ids)'
"""


def query_shape_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count logged calls and distinct callers per query shape.

    A shape is the query text with its literals masked, so calls that differ only in literal values
    are grouped together.
    """
    return calls.summarise_query_shapes(open_tables(spark, source)["query_calls"])


QUERY_SHAPE_USAGE_SQL = r"""
SELECT query_language,
       trim(query_text.regexp_replace('''[^'']*''', '?', 'g').regexp_replace('[0-9]+', '?', 'g')
                      .regexp_replace('[ \t\r\n]+', ' ', 'g'), ' ') AS shape,
       count(DISTINCT call_id) AS calls, count(DISTINCT caller_id) AS callers,
       max(called_at) AS last_called_at
FROM query_calls WHERE query_text IS NOT NULL AND query_language IN ('gremlin', 'cypher')
GROUP BY ALL
"""
