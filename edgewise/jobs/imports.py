"""Jobs that ingest data exported from other graph systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, isnull

from edgewise.operators import records
from edgewise.plans.frames import union_all
from edgewise.sources.store import Output, Store
from edgewise.sources.tables import Source, open_tables

VERTEX_EXPORT_SCHEMA = (
    "vertex_id bigint, label string,"
    " properties struct<name: array<string>, type: array<string>, created_at: array<bigint>>"
)


def convert_raw_records(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Convert raw records to plain JSON and write ``records``, ``row_counts`` and ``quarantine``.

    Nodes, relationships, paths and split integers are converted at any nesting depth, and the graph
    elements are counted. A record containing invalid JSON is quarantined with ``ok`` set to false,
    without affecting other records.
    """
    raw_df = open_tables(spark, source).spread("raw_records", "record_id")
    converted_df = records.convert_records(raw_df)
    key_columns = ["record_id", "result_id"]
    result_columns = ["converted", "nodes", "relationships", "paths"]
    json_line = format_string(
        '{"record_id":%s,"result_id":%s,"record":%s}', *key_columns, "converted"
    )
    store = Store(spark, output)
    with store.commit() as txn:
        txn.split(
            converted_df.withColumn(
                "entries", expr("if(error IS NULL, NULL, entries)")
            ),
            expr("if(error IS NULL, 'converted', 'quarantine')"),
            {
                "converted": [*key_columns, *result_columns],
                "quarantine": [*key_columns, "entries", "error"],
            },
        )
        valid_df = txn.read("converted")
        result_df = union_all([valid_df, txn.read("quarantine")]).withColumn(
            "ok", isnull("error")
        )
        counts_df = result_df.groupBy("result_id").agg(
            expr("count_if(ok) AS row_count"), expr("count_if(NOT ok) AS unreadable")
        )
        txn.replace("records", valid_df.select(json_line.alias("value")), "text")
        txn.replace("row_counts", counts_df)
    return result_df.select("record_id", "ok", *result_columns)


def graph_from_raw_records(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild the ``nodes`` and ``relationships`` tables from the graph elements in raw records.

    An element can appear many times in query results, sometimes inconsistently. Each is
    deduplicated to one row with the union of its labels.
    """
    raw_df = open_tables(spark, source).spread("raw_records", "record_id")
    elements_df = records.extract_elements(raw_df)
    table_columns = {
        "nodes": ["kind", "element_id", "labels", "records"],
        "relationships": elements_df.columns,
    }
    store = Store(spark, output)
    with store.commit() as txn:
        txn.split(
            elements_df,
            expr("if(kind = 'node', 'nodes', 'relationships')"),
            table_columns,
        )
    return union_all(map(store.read, table_columns)).select(*elements_df.columns)


def import_vertex_exports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load a vertex export with array-valued properties into a typed ``vertices`` table.

    Each vertex keeps its first name value, all its types and its first timestamp if that is in
    range. Rows missing an ID or label, and conflicting rows for the same ID, go to ``quarantine``.
    """
    export_df = open_tables(spark, source).read("vertex_exports", VERTEX_EXPORT_SCHEMA)
    table_columns = {
        "vertices": ["vertex_id", "label", "name", "types", "created_at"],
        "quarantine": [*export_df.columns, "reason"],
    }
    store = Store(spark, output)
    with store.commit() as txn:
        target_table = expr("if(reason IS NULL, 'vertices', 'quarantine')")
        txn.split(records.import_vertices(export_df), target_table, table_columns)
    return store.read("vertices")


IMPORT_VERTEX_EXPORTS_SQL = """
WITH accepted AS (
    SELECT *, [s FOR s IN properties.created_at IF s IS NOT NULL][1] AS second
    FROM (SELECT DISTINCT * FROM vertex_exports WHERE vertex_id IS NOT NULL AND label <> '')
    QUALIFY count(*) OVER (PARTITION BY vertex_id) = 1
)
SELECT vertex_id, label, [n FOR n IN properties.name IF n IS NOT NULL][1] AS name,
       coalesce([t FOR t IN properties.type IF t IS NOT NULL], []) AS types,
       make_timestamp(if(second BETWEEN 0 AND 4102444800, second, NULL) * 1000000) AS created_at
FROM accepted
"""
