"""Jobs that process the log of fetched schema documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from edgewise.functions.times import format_iso_timestamp
from edgewise.jobs import film_sql
from edgewise.jobs.overview import SCHEMA_CATALOG_SQL
from edgewise.operators import documents
from edgewise.plans.frames import union_all
from edgewise.sources.films import load_film_graph
from edgewise.sources.store import Output, Store, write_output_table
from edgewise.sources.tables import Source, open_tables

_ENTRIES_CTE = f"""fetches AS (
    SELECT *, if(http_status BETWEEN 200 AND 299, {film_sql.json_object_sql("body")}, NULL) AS document
    FROM schema_documents
), sections AS (
    SELECT fetch_id, 'vertex' AS kind, '$.label' AS name, document -> 'nodes' AS items FROM fetches
    UNION ALL SELECT fetch_id, 'edge', '$.type', document -> 'relationships' FROM fetches
), items AS (
    SELECT fetch_id, kind, name, unnest(items -> '$[*]') AS item,
           generate_subscripts(items -> '$[*]', 1)::INT AS entry_no
    FROM sections WHERE json_type(items) = 'ARRAY'
), entries AS (
    SELECT fetch_id, kind, entry_no,
           if(json_type(item, name) = 'VARCHAR', json_extract_string(item, name), NULL) AS label,
           if(json_type(item, '$.count') IN ('BIGINT', 'UBIGINT'),
              try_cast(json_extract_string(item, '$.count') AS BIGINT), NULL) AS elements,
           if(json_type(item, '$.properties') = 'ARRAY',
              [if(json_type(p) = 'VARCHAR', json_extract_string(p, '$'), NULL)
               FOR p IN json_extract(item, '$.properties[*]')], NULL) AS names
    FROM items
)"""


def read_schema_documents(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Flatten schema documents into ``catalog`` and route failed fetches to ``quarantine``.

    Returns one row per entry of a valid document, and one row of kind 'error' per fetch with a bad
    HTTP status or body. Documents are external input, so fields of the wrong type become null
    instead of causing a failure.
    """
    fetches_df = open_tables(spark, source).spread("schema_documents", "fetch_id")
    entries_df = documents.explode_document_entries(fetches_df)
    fetch_columns = ["fetch_id", "graph_name", "fetched_at"]
    entry_columns = ["kind", "entry_no", "label", "elements", "properties"]
    store = Store(spark, output)
    with store.commit() as txn:
        txn.split(
            entries_df.where("kind IS NOT NULL OR error IS NOT NULL"),
            expr("if(error IS NULL, 'catalog', 'quarantine')"),
            {
                "catalog": [*fetch_columns, *entry_columns],
                "quarantine": [*fetch_columns, "http_status", "body", "error"],
            },
        )
    failures_df = store.read("quarantine").selectExpr(
        "*", "'error' AS kind", "0 AS entry_no"
    )
    fetched_iso = format_iso_timestamp(col("fetched_at")).alias("fetched_iso")
    return union_all([store.read("catalog"), failures_df]).select(
        "fetch_id", *entry_columns, "error", fetched_iso
    )


READ_SCHEMA_DOCUMENTS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT fetch_id, kind, entry_no, label, elements,
       if(list_count(names) = len(names), names, NULL) AS properties, NULL::TEXT AS error,
       {film_sql.iso_timestamp_sql("fetched_at")} AS fetched_iso
FROM entries JOIN fetches USING (fetch_id)
UNION ALL
SELECT fetch_id, 'error', 0, NULL, NULL, NULL, if(http_status BETWEEN 200 AND 299, 'json', 'http'),
       {film_sql.iso_timestamp_sql("fetched_at")}
FROM fetches WHERE document IS NULL
"""


def describe_graph(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write JSON ``descriptions`` of all graphs from their latest schema documents.

    If its latest document is unreadable, the film graph falls back to counts computed from its
    data. Other graphs have no data available, so each gets one row with source 'error'.
    """
    graph = load_film_graph(spark, source)
    descriptions_df = documents.describe_graphs(
        graph.tables["schema_documents"], [graph]
    )
    return (
        write_output_table(descriptions_df, output, "descriptions", "json")
        .where("kind IS NOT NULL OR source = 'error'")
        .select("graph_name", "source", "kind", "label", "elements")
    )


DESCRIBE_GRAPH_SQL = f"""
WITH {_ENTRIES_CTE}, {film_sql.VERTICES_CTE}, {film_sql.EDGES_CTE}, newest AS (
    FROM fetches
    QUALIFY row_number() OVER (PARTITION BY graph_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
), counted AS (
    SELECT 'films' AS graph_name, 'vertex' AS kind, label, count(*) AS n FROM vertices GROUP BY ALL
    UNION ALL SELECT 'films', 'edge', edge_type, count(*) FROM edges GROUP BY ALL
)
SELECT graph_name, 'document' AS source, kind, label, elements
FROM newest JOIN entries USING (fetch_id)
UNION ALL
SELECT graph_name, 'computed', kind, label, n
FROM newest JOIN counted USING (graph_name) WHERE document IS NULL
UNION ALL
SELECT graph_name, 'error', NULL, NULL, NULL
FROM newest WHERE document IS NULL AND graph_name <> 'films'
"""


def schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect labels and properties added or removed between a graph's consecutive documents.

    Such changes can break saved queries. Failed fetches are skipped. A null property means the
    change applies to the label itself.
    """
    return documents.drift(
        open_tables(spark, source).spread("schema_documents", "fetch_id")
    )


SCHEMA_DRIFT_SQL = f"""
WITH {_ENTRIES_CTE}, facts AS (
    SELECT fetch_id AS holder, kind, label, unnest(list_append(names, NULL)) AS property
    FROM entries WHERE label IS NOT NULL
), steps AS (
    SELECT fetch_id, graph_name,
           lag(fetch_id) OVER (PARTITION BY graph_name ORDER BY fetched_at, fetch_id) AS previous
    FROM fetches WHERE document IS NOT NULL QUALIFY previous IS NOT NULL
), later AS (
    SELECT fetch_id, kind, label, property, graph_name FROM steps JOIN facts ON holder = fetch_id
), earlier AS (
    SELECT fetch_id, kind, label, property, graph_name FROM steps JOIN facts ON holder = previous
)
SELECT *, 'added' AS drift FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def audit_schema_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the film graph's documented counts and properties with its actual data.

    Documents reflect only what their source reported, and may be stale.
    """
    graph = load_film_graph(spark, source)
    return documents.audit(graph.tables["schema_documents"], graph)


AUDIT_SCHEMA_DOCUMENTS_SQL = f"""
WITH {_ENTRIES_CTE}, own AS (
    SELECT fetch_id, graph_name FROM fetches WHERE graph_name = 'films' AND document IS NOT NULL
), claims AS (
    SELECT fetch_id, kind, label, max(elements) AS claimed, flatten(list(names)) AS named
    FROM entries JOIN own USING (fetch_id) WHERE label IS NOT NULL GROUP BY fetch_id, kind, label
), facts AS (
    SELECT fetch_id, kind, label, elements AS actual, list(property) AS held
    FROM (SELECT 'films' AS graph_name, * FROM ({SCHEMA_CATALOG_SQL})) JOIN own USING (graph_name)
    GROUP BY ALL
), compared AS (
    SELECT * REPLACE (
        list_distinct(coalesce(named, [])) AS named, list_distinct(coalesce(held, [])) AS held
    )
    FROM claims FULL JOIN facts USING (fetch_id, kind, label)
)
SELECT fetch_id, kind, label, claimed, actual,
       list_sort([p FOR p IN held IF NOT list_contains(named, p)]) AS undocumented,
       list_sort([p FOR p IN named IF NOT list_contains(held, p)]) AS unknown
FROM compared
"""


def schema_fetch_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find the periods in which a graph's schema could not be fetched.

    An outage starts at the first of a run of failed fetches and ends at the next successful one.
    Ongoing outages have a null end time.
    """
    return documents.find_outages(
        open_tables(spark, source).spread("schema_documents", "fetch_id")
    )


SCHEMA_FETCH_OUTAGES_SQL = f"""
WITH {_ENTRIES_CTE}, failures AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS answered, (
        SELECT min({{moment: g.fetched_at, id: g.fetch_id}}) FROM fetches g
        WHERE g.graph_name = f.graph_name AND g.document IS NOT NULL
          AND (g.fetched_at, g.fetch_id) > (f.fetched_at, f.fetch_id)
    ) AS recovery
    FROM fetches f WHERE document IS NULL
)
SELECT graph_name, min(fetched_at) AS began_at, min(recovery.moment) AS ended_at,
       count(*) FILTER (NOT answered) AS failed_requests, count(*) FILTER (answered) AS bad_bodies
FROM failures GROUP BY graph_name, recovery
"""
