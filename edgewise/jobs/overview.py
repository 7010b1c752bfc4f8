"""Jobs that profile a graph and validate its sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from edgewise.graph import PropertyGraph
from edgewise.jobs.film_sql import EDGES_CTE, VERTICES_CTE
from edgewise.operators import summary
from edgewise.operators.discovery import infer_mapping
from edgewise.operators.status import check_status
from edgewise.sources.films import FILMS, load_film_graph
from edgewise.sources.mapping import EdgeSource, End, GraphMapping, VertexSource
from edgewise.sources.store import Output, Store, write_output_table
from edgewise.sources.tables import Source, open_tables
from edgewise.sources.trade import trade_graph

# The film graph with two extra sources that reference a possibly missing table and column.
EXTENDED_FILMS = replace(
    FILMS,
    vertices=[*FILMS.vertices, VertexSource("Studio", "lost_studios", "studio_id")],
    edges=[
        *(source for source in FILMS.edges if source.label != "SEQUEL_OF"),
        EdgeSource(
            "REVIEWED", "links", End("Person", "src_id"), End("Movie", "review_id")
        ),
    ],
)

ORDER_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def graph_summary(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count vertices and edges, in total and per label, and write a JSON ``summary``.

    Useful as a first look at an unfamiliar graph. Every edge row with non-null endpoints is
    counted, including duplicate and dangling edges. Vertex and edge totals have a null label and
    are present even for an empty graph.
    """
    graph = load_film_graph(spark, source)
    with Store(spark, output).commit() as transaction:
        counts = transaction.replace("counts", summary.summarise_graph(graph))
        transaction.replace(
            "summary", summary.build_summary_document(graph, counts), "json"
        )
    return counts


GRAPH_SUMMARY_SQL = f"""
WITH {VERTICES_CTE}, {EDGES_CTE}
SELECT 'vertex' AS kind, label, count(*) AS elements FROM vertices GROUP BY ROLLUP (label)
UNION ALL
SELECT 'edge', edge_type, count(*) FROM edges GROUP BY ROLLUP (edge_type)
"""


def schema_catalog(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """List each label's properties with type and non-null count, and write a JSON ``schema``.

    The catalog shows which properties can be queried. ``filled`` counts non-null values, including
    empty strings, empty arrays and NaN.
    """
    with Store(spark, output).commit() as transaction:
        entries = transaction.replace(
            "catalog", summary.catalog(load_film_graph(spark, source))
        )
        transaction.replace("schema", summary.build_schema_document(entries), "json")
    return entries


SCHEMA_CATALOG_SQL = """
WITH labels (label, kind, elements, entries) AS (
    SELECT 'Person', 'vertex', count(*), [
        ('name', 'string', count(name)), ('age', 'integer', count(age)),
        ('city', 'string', count(city)), ('account_type', 'string', count(account_type)),
        ('verified', 'boolean', count(verified)), ('aliases', 'list', count(aliases)),
        ('created_at', 'timestamp', count(created_at)), ('profile', 'string', count(profile))]
    FROM people
    UNION ALL
    SELECT 'Movie', 'vertex', count(*), [
        ('title', 'string', count(title)), ('release_year', 'integer', count(release_year)),
        ('genres', 'list', count(genres)), ('rating', 'double', count(rating)),
        ('synopsis', 'string', count(synopsis))]
    FROM movies
    UNION ALL
    SELECT 'ACTED_IN', 'edge', count(*), [
        ('role_name', 'string', count(role_name)), ('credit_year', 'integer', count(credit_year))]
    FROM acting_credits WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL
    SELECT 'DIRECTED', 'edge', count(*), [('credit_year', 'integer', count(credit_year))]
    FROM directing_credits WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL
    SELECT 'CONNECTS_TO', 'edge', count(*), [
        ('weight', 'integer', count(weight)), ('channel', 'string', count(channel)),
        ('created_at', 'timestamp', count(created_at)),
        ('received_at', 'timestamp', count(received_at)), ('note', 'string', count(note))]
    FROM links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
    UNION ALL
    SELECT 'SEQUEL_OF', 'edge', count(sequel_of), [NULL] FROM movies
)
SELECT label, entry[1] AS property, kind, entry[2] AS value_type, elements, entry[3] AS filled
FROM (SELECT label, kind, elements, unnest(entries) AS entry FROM labels)
"""


def edge_multiplicity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each edge type's cardinality (e.g. one-to-many) and maximum fan-in and fan-out.

    The mapping doesn't declare cardinality, but it determines how pattern matches grow per hop.
    """
    return summary.compute_multiplicity(load_film_graph(spark, source))


EDGE_MULTIPLICITY_SQL = f"""
WITH {EDGES_CTE}, partners AS (
    SELECT *, count(DISTINCT end_id) OVER (PARTITION BY edge_type, start_id) AS outs,
           count(DISTINCT start_id) OVER (PARTITION BY edge_type, end_id) AS ins
    FROM (SELECT DISTINCT * FROM edges)
)
SELECT edge_type, split_part(min(start_id), ':', 1) AS start_label, count(*) AS edges,
       count(*) FILTER (start_id = end_id) AS self_loops,
       count(*) - count(DISTINCT (start_id, end_id)) AS parallel_edges,
       max(outs) AS most_out, max(ins) AS most_in,
       if(most_in > 1, 'many', 'one') || '-to-' || if(most_out > 1, 'many', 'one') AS shape
FROM partners GROUP BY edge_type
"""


def source_status(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    mapping: GraphMapping = EXTENDED_FILMS,
) -> DataFrame:
    """Report which declared sources can be read, and write a JSON ``status``.

    A source is readable if its table opens and has the declared columns; ``row_count`` then covers
    the whole table. An unreadable source is reported with an error without stopping other checks.
    """
    report = check_status(PropertyGraph(mapping, open_tables(spark, source)))
    write_output_table(report.document(), output, "status", "json")
    return report.rows()


def trade_graph_views(spark: SparkSession, source: Source) -> DataFrame:
    """Expose the trade graph as ``trade_*`` SQL views and report how its labels are related.

    The mapping is validated against the tables first. The result has one row per edge type and pair
    of endpoint labels, with total and dangling edge counts.
    """
    tables = open_tables(spark, source)
    trade_graph(spark, tables, line_ids=True).checked().create_views()
    # The counts don't need edge ids, so skip numbering the order lines.
    return summary.summarise_structure(trade_graph(spark, tables))


_TRADE_CTE = """vertices (label, key) AS (
    SELECT 'Region', r_regionkey FROM region
    UNION ALL SELECT 'Nation', n_nationkey FROM nation
    UNION ALL SELECT 'Customer', c_custkey FROM customer
    UNION ALL SELECT 'Supplier', s_suppkey FROM supplier
    UNION ALL SELECT 'Part', p_partkey FROM part
    UNION ALL SELECT 'Order', o_orderkey FROM orders
    UNION ALL SELECT DISTINCT 'User', user_id FROM events WHERE user_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'Event', event_id FROM events WHERE event_id IS NOT NULL
), edges (edge_type, start_label, src, end_label, dst) AS (
    SELECT 'IN_REGION', 'Nation', n_nationkey, 'Region', n_regionkey FROM nation
    UNION ALL SELECT 'IN_NATION', 'Customer', c_custkey, 'Nation', c_nationkey FROM customer
    UNION ALL SELECT 'IN_NATION', 'Supplier', s_suppkey, 'Nation', s_nationkey FROM supplier
    UNION ALL SELECT 'PLACED', 'Customer', o_custkey, 'Order', o_orderkey FROM orders
    UNION ALL SELECT 'CONTAINS', 'Order', l_orderkey, 'Part', l_partkey FROM lineitem
    UNION ALL SELECT 'FULFILLED_BY', 'Order', l_orderkey, 'Supplier', l_suppkey FROM lineitem
    UNION ALL SELECT 'PERFORMED', 'User', user_id, 'Event', event_id FROM events
)"""

TRADE_GRAPH_VIEWS_SQL = f"""
WITH {_TRADE_CTE}
SELECT edge_type, start_label, end_label, count(*) AS edges,
       count(*) FILTER (a.key IS NULL OR b.key IS NULL) AS dangling,
       (SELECT count(*) FROM vertices WHERE label = start_label) AS start_vertices,
       (SELECT count(*) FROM vertices WHERE label = end_label) AS end_vertices
FROM edges
LEFT JOIN vertices a ON a.label = start_label AND a.key = src
LEFT JOIN vertices b ON b.label = end_label AND b.key = dst
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY edge_type, start_label, end_label
"""


def trade_graph_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the trade graph's vertices and edges, in total and per label.

    Users and events have no dedicated tables; they are derived from distinct keys in the event log.
    """
    return summary.summarise_graph(trade_graph(spark, source))


TRADE_GRAPH_SUMMARY_SQL = f"""
WITH {_TRADE_CTE}
SELECT 'vertex' AS kind, label, count(*) AS elements FROM vertices GROUP BY ROLLUP (label)
UNION ALL
SELECT 'edge', edge_type, count(*) FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY ROLLUP (edge_type)
"""


def discover_graph_mapping(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    tables: Sequence[str] = ORDER_TABLES,
    min_match_ratio: str = "9/10",
) -> DataFrame:
    """Infer a graph mapping for unmapped tables and write its ``keys`` and candidate ``edges``.

    Inference uses only the values of integer columns, never their names. A column is a foreign key
    candidate if another table's key contains at least ``min_match_ratio`` of its values. The
    referenced key with the highest coverage is ranked first.
    """
    keys, edges = infer_mapping(
        open_tables(spark, source), tables, Fraction(str(min_match_ratio))
    )
    with Store(spark, output).commit() as transaction:
        transaction.replace("keys", keys)
        return transaction.replace("edges", edges)
