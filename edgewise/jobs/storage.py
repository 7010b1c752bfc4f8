"""Jobs that export a graph or incrementally update a stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.film_sql import EDGES_CTE, GRAPH_CTE, VERTICES_CTE
from edgewise.operators import json_export, pair_totals, storage
from edgewise.plans.frames import quoted, union_all
from edgewise.sources.films import FILM_SCHEMAS, PERSON_FEED, load_film_graph
from edgewise.sources.store import Output, Store
from edgewise.sources.tables import Source, open_tables
from edgewise.sources.trade import trade_graph


def build_graph_store(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate the sources, write clean vertex and edge tables, and return row counts by outcome.

    Each row is either 'stored' or quarantined as 'repeat' (duplicate), 'null_end' or 'dangling'.
    Use ``operators.storage.read_graph`` to load the written tables as a graph.
    """
    graph = load_film_graph(spark, source)
    storage.check_sources(graph, FILM_SCHEMAS)
    return storage.write_clean_graph(graph, Store(spark, output))


BUILD_GRAPH_STORE_SQL = f"""
WITH {GRAPH_CTE}, outcomes AS (
    SELECT label, 'stored' AS outcome FROM vertices
    UNION ALL
    SELECT edge_type, CASE
        WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
        WHEN start_id IS NULL OR end_id IS NULL THEN 'null_end'
        WHEN id IN (SELECT id FROM attached) THEN 'stored'
        ELSE 'dangling' END
    FROM edge_rows
)
SELECT label, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
"""


def export_graph_json(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the graph as JSON Lines, then read it back and return one row per element.

    Nulls are written explicitly, integers are exact and timestamps keep microsecond precision. NaN
    and infinities become null. ``filled`` counts an element's non-null properties. Unless
    ``compression`` specifies a codec or 'none', the files are gzipped if the tables exceed 32 MiB.
    """
    store = Store(spark, output)
    json_export.export_json(load_film_graph(spark, source), store, compression)
    return union_all(
        map(_parse_exported_records, json_export.read_export(store).values())
    )


def _parse_exported_records(lines: DataFrame) -> DataFrame:
    record_schema = lines.schema["record"].dataType
    is_edge = "startNodeId" in record_schema.names
    property_names = record_schema["properties"].dataType.names
    non_null_flags = (
        f"int(record.properties.{quoted(name)} IS NOT NULL)" for name in property_names
    )
    return lines.selectExpr(
        "record.id",
        f"string({'record.startNodeId' if is_edge else 'NULL'}) AS start_id",
        f"string({'record.endNodeId' if is_edge else 'NULL'}) AS end_id",
        f"{' + '.join(non_null_flags) or 0} AS filled",
        "document",
    )


def export_subgraph(
    spark: SparkSession, source: Source, output: Output = None, city: str = "Ostrequay"
) -> DataFrame:
    """Write the subgraph induced by a city's residents and the movies they acted in or directed.

    Each edge between two selected vertices is written once, so there are no dangling edges.
    Returns the vertices and edges that were written.
    """
    graph = load_film_graph(spark, source)
    people = graph.V(labels=["Person"]).has("city", city)
    store = Store(spark, output)
    storage.write_subgraph(
        graph, people.union(people.out("ACTED_IN", "DIRECTED")).rows, store
    )
    vertices = store.read("vertices").selectExpr("id", "'vertex' AS kind")
    edges = store.read("edges").selectExpr("id", "'edge' AS kind", "start_id", "end_id")
    return union_all([vertices, edges])


EXPORT_SUBGRAPH_SQL = f"""
WITH {GRAPH_CTE}, residents AS (
    SELECT 'Person:' || person_id AS id FROM people WHERE city = 'Ostrequay'
), chosen AS (
    FROM residents
    UNION
    SELECT end_id FROM attached
    WHERE edge_type IN ('ACTED_IN', 'DIRECTED') AND start_id IN (FROM residents)
)
SELECT id, 'vertex' AS kind, NULL::TEXT AS start_id, NULL::TEXT AS end_id FROM chosen
UNION
SELECT id, 'edge', start_id, end_id FROM edges
WHERE start_id IN (FROM chosen) AND end_id IN (FROM chosen)
"""


def detach_delete_people(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the graph without unverified promoters and their edges, and return deletion counts.

    The source tables are not modified. Edges that were already dangling are preserved.
    """
    unverified_promoter = "account_type = 'promoter' AND verified IS NOT TRUE"
    graph = load_film_graph(spark, source)
    return storage.detach_delete(graph, unverified_promoter, Store(spark, output))


DETACH_DELETE_PEOPLE_SQL = f"""
WITH {VERTICES_CTE}, {EDGES_CTE}, deleted AS (
    SELECT 'Person:' || person_id FROM people
    WHERE account_type = 'promoter' AND verified IS NOT TRUE
), elements AS (
    SELECT label, id IN (FROM deleted) AS gone FROM vertices
    UNION ALL SELECT edge_type, start_id IN (FROM deleted) OR end_id IN (FROM deleted) FROM edges
    UNION ALL
    SELECT unnest(['Person', 'Movie', 'ACTED_IN', 'DIRECTED', 'CONNECTS_TO', 'SEQUEL_OF']), NULL
)
SELECT label, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS remaining
FROM elements GROUP BY label
"""


def stable_edge_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign deterministic ids to edges derived from order lines, which have no primary key.

    Order key and line number aren't unique, so the id is suffixed with the row number within that
    group, ordered by the remaining columns.
    """
    edges = trade_graph(spark, source, line_ids=True).edges("CONTAINS", "FULFILLED_BY")
    return edges.selectExpr(
        "id AS edge_id", "start_id", "end_id", "quantity", "shipdate"
    )


STABLE_EDGE_IDS_SQL = """
WITH numbered AS (
    SELECT *, concat(':Order:', l_orderkey, ':', l_linenumber, ':', row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_partkey NULLS FIRST, l_suppkey NULLS FIRST, l_quantity NULLS FIRST,
                 l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_tax NULLS FIRST,
                 l_returnflag NULLS FIRST, l_linestatus NULLS FIRST, l_shipdate NULLS FIRST
    )) AS tail
    FROM lineitem
), edges AS (
    SELECT 'CONTAINS' || tail AS edge_id, 'Part:' || l_partkey AS end_id, * FROM numbered
    UNION ALL SELECT 'FULFILLED_BY' || tail, 'Supplier:' || l_suppkey, * FROM numbered
)
SELECT edge_id, 'Order:' || l_orderkey AS start_id, end_id,
       l_quantity AS quantity, l_shipdate AS shipdate
FROM edges WHERE end_id IS NOT NULL
"""


def merge_person_changes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the CDC feed of upserts and deletes into the stored people table and return the table.

    The latest valid change per person wins regardless of arrival order, so the merge is idempotent
    and independent of batching. ``outcome`` is 'kept', 'updated' or 'created'.
    """
    tables = open_tables(spark, source)
    store = Store(spark, output)
    PERSON_FEED.merge(store, tables["people"], tables["person_changes"])
    return PERSON_FEED.current(store)


MERGE_PERSON_CHANGES_SQL = """
WITH deciding AS (
    FROM person_changes
    WHERE person_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT person_id, name, age, city, 'kept' AS outcome
FROM people ANTI JOIN deciding USING (person_id)
UNION ALL
SELECT person_id, name, age, city,
       if(person_id IN (SELECT person_id FROM people), 'updated', 'created')
FROM deciding WHERE change_type = 'upsert'
"""


def merge_link_pairs(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge links in monthly batches into one stored relationship per sender and receiver.

    Each pair stores its link count, total weight, first and last timestamps and latest channel.
    A rerun processes only the months that are new or whose links have changed.
    """
    store = Store(spark, output)
    pair_totals.merge_by_month(store, open_tables(spark, source)["links"])
    return pair_totals.read_pairs(store)


MERGE_LINK_PAIRS_SQL = """
SELECT src_id, dst_id, count(*) AS link_count, coalesce(sum(weight), 0)::BIGINT AS total_weight,
       min(created_at) AS first_at, max(created_at) AS last_at,
       last(channel ORDER BY created_at NULLS FIRST, link_id) AS last_channel
FROM (SELECT DISTINCT * FROM links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL)
GROUP BY src_id, dst_id
"""
