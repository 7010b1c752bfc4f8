"""Graph profiling: element counts, a property catalog and label-to-label structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from edgewise.functions.values import type_name
from edgewise.graph import PropertyGraph
from edgewise.plans.frames import literal, quoted, union_all
from edgewise.sources.mapping import EdgeSource, ElementSource
from edgewise.sources.tables import create_local_df


def count_elements(
    graph: PropertyGraph, sources: Sequence[ElementSource] = ()
) -> DataFrame:
    """Return the ``kind``, ``label`` and number of ``elements`` per source (all by default)."""
    return union_all(
        graph.table_rows(source).selectExpr(
            f"'{source.kind}' AS kind",
            f"'{source.label}' AS label",
            "count(1) AS elements",
        )
        for source in sources or graph.mapping.sources
    )


def summarise_graph(graph: PropertyGraph) -> DataFrame:
    """Count elements per non-empty label and edge type, with each kind's total under a null label.

    A multi-label vertex is counted once per label, but only once in the total.
    """
    zero_totals = [("vertex", None, 0), ("edge", None, 0)]
    dynamic_sources = [
        source for source in graph.mapping.sources if source.label_column
    ]
    declared_label = when(
        ~col("label").isin([source.label for source in dynamic_sources]), col("label")
    )
    rollup_label = explode(array_distinct(array(lit(None), declared_label)))
    counts = [
        create_local_df(
            graph.spark, zero_totals, "kind string, label string, elements bigint"
        ),
        count_elements(graph).withColumn("label", rollup_label),
    ]
    for source in dynamic_sources:
        label_sql = "explode(_labels)" if source.kind == "vertex" else "type"
        columns = f"'{source.kind}' AS kind", f"{label_sql} AS label", "1L AS elements"
        labels_df = graph.frame(source).selectExpr(*columns)
        counts.append(labels_df.where("label IS NOT NULL"))
    return (
        union_all(counts)
        .groupBy("kind", "label")
        .agg(F.sum("elements").alias("elements"))
        .where("label IS NULL OR elements > 0")
    )


def build_summary_document(graph: PropertyGraph, summary: DataFrame) -> DataFrame:
    """Convert a graph summary to a single nested record that includes source metadata."""

    def build_total_sql(kind: str) -> str:
        return f"coalesce(sum(elements) FILTER (WHERE kind = '{kind}' AND label IS NULL), 0)"

    def build_labels_sql(kind: str, alias: str) -> str:
        entries = f"collect_list(struct(label AS {alias}, elements AS count))"
        return f"sort_array({entries} FILTER (WHERE kind = '{kind}' AND label IS NOT NULL))"

    return summary.selectExpr(
        f"{literal(f'{graph.mapping.name} in {graph.tables.name}')} AS source",
        "'property graph over tables' AS graphType",
        f"{build_total_sql('vertex')} AS totalNodes",
        f"{build_total_sql('edge')} AS totalRelationships",
        f"{build_labels_sql('vertex', 'label')} AS nodeLabels",
        f"{build_labels_sql('edge', 'type')} AS relationshipTypes",
        "current_timestamp() AS timestamp",
    )


def catalog(graph: PropertyGraph) -> DataFrame:
    """List each label's properties with their types and counts.

    ``elements`` is the label's row count and ``filled`` is the property's non-null count. A label
    without properties produces one row with a null property.
    """
    kind_by_label = {source.label: source.kind for source in graph.mapping.sources}
    return union_all(
        _build_label_catalog(graph, label, kind)
        for label, kind in kind_by_label.items()
    )


def _build_label_catalog(graph: PropertyGraph, label: str, kind: str) -> DataFrame:
    def build_entry(
        name: str | None, value_type: str | None, non_null_count: Column
    ) -> Column:
        fields = struct(lit(name), lit(value_type), non_null_count)
        return fields.cast("struct<property:string,value_type:string,filled:bigint>")

    df = graph.vertices(label) if kind == "vertex" else graph.edges(label)
    types = graph.property_types(s for s in graph.mapping.sources if s.label == label)
    entries = [
        build_entry(name, type_name(types[name]), count(quoted(name))) for name in types
    ]
    entries_array = array(*entries or [build_entry(None, None, lit(None))])
    return (
        df.agg(count("*").alias("elements"), entries_array.alias("entries"))
        .selectExpr(
            f"'{label}' AS label", f"'{kind}' AS kind", "elements", "inline(entries)"
        )
        .select("label", "property", "kind", "value_type", "elements", "filled")
    )


def build_schema_document(catalog_df: DataFrame) -> DataFrame:
    """Convert a catalog to a single-row schema document with ``nodes`` and ``relationships``."""

    def build_labels_sql(kind: str, alias: str) -> str:
        labels = (
            f"collect_list(struct(label AS {alias}, elements AS count, properties))"
        )
        return f"sort_array({labels} FILTER (WHERE kind = '{kind}'))"

    return (
        catalog_df.groupBy("kind", "label", "elements")
        .agg(expr("sort_array(collect_list(property)) AS properties"))
        .selectExpr(
            f"{build_labels_sql('vertex', 'label')} AS nodes",
            f"{build_labels_sql('edge', 'type')} AS relationships",
        )
    )


def compute_multiplicity(graph: PropertyGraph) -> DataFrame:
    """Compute self-loop counts, parallel edge counts and cardinality for each edge source.

    ``most_out`` and ``most_in`` are the maximum numbers of distinct out- and in-neighbours of a
    vertex, and ``shape`` is the resulting cardinality, such as one-to-many. Rows are deduplicated,
    and dangling edges are included.
    """
    return union_all(
        _compute_source_multiplicity(graph, source) for source in graph.mapping.edges
    ).selectExpr(
        "*",
        "if(most_in > 1, 'many', 'one') || '-to-' || if(most_out > 1, 'many', 'one') AS shape",
    )


def _compute_source_multiplicity(graph: PropertyGraph, source: EdgeSource) -> DataFrame:
    is_loop = "src = dst" if source.start.label == source.end.label else "false"
    return (
        graph.distinct_frame(source)
        .groupBy("src", "dst")
        .agg(count("*").alias("edges"), expr(f"count_if({is_loop}) AS loops"))
        .selectExpr(
            "stack(2, true, src, false, dst) AS (leaving, id)", "edges", "loops"
        )
        .groupBy("leaving", "id")
        .agg(
            expr("count(1) AS arcs"), expr("sum(edges) edges"), expr("sum(loops) loops")
        )
        .selectExpr(
            f"'{source.label}' AS edge_type",
            f"'{source.start.label}' AS start_label",
            "sum(edges) FILTER (WHERE leaving) AS edges",
            "sum(loops) FILTER (WHERE leaving) AS self_loops",
            "sum(edges - arcs) FILTER (WHERE leaving) AS parallel_edges",
            "max(arcs) FILTER (WHERE leaving) AS most_out",
            "max(arcs) FILTER (WHERE NOT leaving) AS most_in",
        )
        .where("edges > 0")
    )


def summarise_structure(graph: PropertyGraph) -> DataFrame:
    """Return edge, dangling edge and vertex counts for each edge type and endpoint label pair."""
    relations = union_all(
        _count_relation_edges(graph, source) for source in graph.mapping.edges
    )
    # Small enough to broadcast: one row per declared label.
    vertex_counts = broadcast(count_elements(graph, graph.mapping.vertices))
    start_counts = vertex_counts.selectExpr(
        "label AS start_label", "elements AS start_vertices"
    )
    end_counts = vertex_counts.selectExpr(
        "label AS end_label", "elements AS end_vertices"
    )
    return (
        relations.where("edges > 0")
        .join(start_counts, "start_label")
        .join(end_counts, "end_label")
        .select(*relations.columns, "start_vertices", "end_vertices")
    )


def _count_relation_edges(graph: PropertyGraph, source: EdgeSource) -> DataFrame:
    return graph.with_dangling(graph.frame(source), source).selectExpr(
        f"'{source.label}' AS edge_type",
        f"'{source.start.label}' AS start_label",
        f"'{source.end.label}' AS end_label",
        "count(1) AS edges",
        "count_if(_dangling) AS dangling",
    )
