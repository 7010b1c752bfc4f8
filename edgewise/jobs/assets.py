"""Jobs for the asset graph, which is versioned and reads its labels from data columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from edgewise.graph import PropertyGraph
from edgewise.operators import summary
from edgewise.operators.differences import diff_snapshots
from edgewise.operators.labels import compute_label_overlap
from edgewise.operators.match_tables import SIGN, MatchDelta, MatchTable
from edgewise.operators.motifs import Motif
from edgewise.operators.range_store import ValueRange, RangeStore
from edgewise.plans.frames import union_all
from edgewise.sources.assets import load_asset_graph
from edgewise.sources.store import Output, Store, write_output_table
from edgewise.sources.tables import Source, open_tables, create_local_df

PAYMENT_BETWEEN_HOLDINGS = (
    Motif()
    .vertex("a_id", "Account")
    .edge("a_id", "OWNS", "b_id", name="r_id")
    .edge("b_id", "PAID", "c_id", name="s_id")
    .edge("c_id", "OWNS", "d_id", name="t_id")
)

RANGES = {
    "balance": ValueRange(0, 1000),
    "score": ValueRange(low=4.0),
    "opened_at": ValueRange(
        datetime(2023, 1, 1), datetime(2024, 1, 1), include_high=False
    ),
}
RANGE_FILTERS = {
    "balance": {"balance": RANGES["balance"]},
    "score": {"score": RANGES["score"]},
    "opened": {"opened_at": RANGES["opened_at"]},
    "all": RANGES,
}


def graph_diff(
    spark: SparkSession,
    source: Source,
    old_version: str = "before",
    new_version: str = "after",
) -> DataFrame:
    """List the vertices, edges and properties that differ between two versions of the graph.

    An added or removed element produces one row with a null field, plus one row for each of its
    fields. Labels are compared as sets; other arrays are compared element-wise.
    """
    tables = open_tables(spark, source)
    normalized_labels = expr(
        "nullif(sort_array(array_distinct(array_compact(labels))), array())"
    )
    vertices = (
        tables[f"vertices_{v}"].withColumn("labels", normalized_labels)
        for v in (old_version, new_version)
    )
    edges = (tables[f"edges_{v}"] for v in (old_version, new_version))
    changed_vertices = diff_snapshots(*vertices, "vertex_id").selectExpr(
        "'vertex' AS kind", "*"
    )
    return changed_vertices.union(
        diff_snapshots(*edges, "edge_id").selectExpr("'edge'", "*")
    )


def multi_label_overlap(
    spark: SparkSession, source: Source, output: Output = None, version: str = "after"
) -> DataFrame:
    """Report shared vertices and connecting edges per label pair, and write a JSON ``summary``.

    A vertex is counted under each of its labels (null if it has none) and once in the totals.
    Dangling edges are excluded from both the result and the summary.
    """
    graph = load_asset_graph(spark, source, version)
    edges = graph.tables[f"edges_{version}"]
    vertex_keys = graph.vertices().select("key")
    for join_key in ("src_id", "dst_id"):
        edges = edges.join(vertex_keys.toDF(join_key), join_key, "left_semi")
    filtered_graph = PropertyGraph(
        graph.mapping, graph.tables.replacing(**{f"edges_{version}": edges})
    )
    write_output_table(
        summary.build_summary_document(graph, summary.summarise_graph(filtered_graph)),
        output,
        "summary",
        "json",
    )

    edge_pattern = graph.match("a", "Vertex").out("EDGE", "b", edge="e")
    return compute_label_overlap(
        graph.V().elements().select("labels"),
        edge_pattern.select(
            "e.type", "a._labels AS start_labels", "b._labels AS end_labels"
        ),
    )


MULTI_LABEL_OVERLAP_SQL = """
WITH labelled AS (
    SELECT vertex_id, unnest(if(list_unique(labels) > 0, list_distinct(labels), [NULL])) AS label
    FROM vertices_after
), facts AS (
    SELECT a.label AS label_a, b.label AS label_b, vertex_id, NULL AS edge_id, NULL AS edge_type
    FROM labelled a JOIN labelled b USING (vertex_id)
    UNION ALL
    SELECT a.label, b.label, NULL, edge_id, edge_type
    FROM edges_after JOIN labelled a ON a.vertex_id = src_id JOIN labelled b ON b.vertex_id = dst_id
)
SELECT label_a, label_b,
       (SELECT count(*) FROM labelled WHERE label IS NOT DISTINCT FROM label_a) AS vertices_a,
       count(vertex_id) AS shared_vertices, count(edge_id) AS edges,
       list_sort(list_distinct(list(edge_type))) AS edge_types,
       (SELECT count(*) FROM vertices_after) AS total_vertices,
       (SELECT count(DISTINCT edge_id) FROM facts) AS total_edges
FROM facts GROUP BY label_a, label_b
"""


def maintain_pattern_matches(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    old_version: str = "before",
    new_version: str = "after",
    motif: Motif = PAYMENT_BETWEEN_HOLDINGS,
) -> DataFrame:
    """Incrementally update a stored match table to the new graph version and return the changes.

    The default motif is ``(a:Account)-[:OWNS]->(b)-[:PAID]->(c)-[:OWNS]->(d)``. The table is first
    built from scratch if it is at neither version, and is left unchanged if it is already at the
    new version. Use ``MatchTable.read`` to read it.
    """
    delta = MatchDelta(
        motif,
        load_asset_graph(spark, source, old_version),
        load_asset_graph(spark, source, new_version),
    )
    table = MatchTable(Store(spark, output))
    if not table.accepts(delta):
        table.write(delta)
    table.update(delta)
    change_expr = f"if({SIGN} > 0, 'gained', 'lost') AS change"
    return delta.changes.selectExpr(change_expr, f"* EXCEPT ({SIGN})")


def _pattern_matches_sql(version: str) -> str:
    return f"""(
    WITH e AS (
        FROM edges_{version} WHERE src_id IN (SELECT vertex_id FROM vertices_{version})
                               AND dst_id IN (SELECT vertex_id FROM vertices_{version})
    )
    SELECT r.edge_id AS r_id, s.edge_id AS s_id, t.edge_id AS t_id,
           r.src_id AS a_id, s.src_id AS b_id, t.src_id AS c_id, t.dst_id AS d_id
    FROM vertices_{version} JOIN e r ON r.src_id = vertex_id
    JOIN e s ON s.src_id = r.dst_id JOIN e t ON t.src_id = s.dst_id
    WHERE list_contains(labels, 'Account') AND r.edge_id <> t.edge_id
      AND r.edge_type = 'OWNS' AND s.edge_type = 'PAID' AND t.edge_type = 'OWNS'
)"""


MAINTAIN_PATTERN_MATCHES_SQL = f"""
WITH earlier AS {_pattern_matches_sql("before")}, later AS {_pattern_matches_sql("after")}
SELECT 'lost' AS change, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'gained', * FROM (FROM later EXCEPT FROM earlier)
"""


def range_search_store(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    version: str = "after",
    filters: Mapping[str, Mapping[str, ValueRange]] = RANGE_FILTERS,
) -> DataFrame:
    """Store vertices for range queries on balance, score and opening time, then run the filters.

    The ``vertices`` table has one row per vertex, in an order that is independent of the filters.
    The JSON ``report`` records how many partitions each filter read and how many it skipped.
    """
    range_store = RangeStore(Store(spark, output))
    range_store.write(
        open_tables(spark, source)[f"vertices_{version}"], "vertex_id", list(RANGES)
    )
    results = {name: range_store.search(ranges) for name, ranges in filters.items()}
    scan_stats = [
        (name, result.parts_read, result.parts_skipped)
        for name, result in results.items()
    ]
    report = create_local_df(
        spark, scan_stats, "filter_name string, parts_read long, parts_skipped long"
    )
    with range_store.store.commit() as transaction:
        transaction.replace("report", report, "json")
    return union_all(
        result.rows.select(lit(name).alias("filter_name"), "vertex_id", "name", *RANGES)
        for name, result in results.items()
    )


RANGE_SEARCH_STORE_SQL = """
WITH tested AS (
    SELECT *, balance BETWEEN 0 AND 1000 AS by_balance, score >= 4 AND NOT isnan(score) AS by_score,
           year(opened_at) = 2023 AS by_time
    FROM vertices_after
)
SELECT filter_name, vertex_id, name, balance, score, opened_at
FROM (
    SELECT *, unnest(['balance', 'score', 'opened', 'all']) AS filter_name,
           unnest([by_balance, by_score, by_time, by_balance AND by_score AND by_time]) AS passes
    FROM tested
)
WHERE passes
"""
