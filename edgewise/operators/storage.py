"""Write a graph or subgraph as self-contained vertex and edge tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    min_by,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from edgewise.graph import PropertyGraph
from edgewise.operators.summary import count_elements
from edgewise.plans.frames import quoted, union_all
from edgewise.plans.skew import with_half_size_partitions, force_shuffle_key
from edgewise.sources.mapping import (
    EDGE_COLUMNS,
    EdgeSource,
    End,
    GraphMapping,
    MappingError,
    VertexSource,
)
from edgewise.sources.store import StoreTransaction, Output, Store
from edgewise.sources.tables import Tables


def read_graph(spark: SparkSession, folder: Output) -> PropertyGraph:
    """Load a graph written by this module."""
    store = Store(spark, folder)
    stored_mapping = store.notes["mapping"]
    mapping = GraphMapping(
        stored_mapping["name"],
        [VertexSource(**source) for source in stored_mapping["vertices"]],
        [EdgeSource(**source) for source in stored_mapping["edges"]],
        stored_mapping["key_type"],
    )
    return PropertyGraph(
        mapping, Tables(spark, {t: store.read(t) for t in ("vertices", "edges")})
    )


def check_sources(graph: PropertyGraph, schemas: Mapping[str, str]) -> None:
    """Raise if a declared column is missing or mistyped, or a vertex key is null or duplicated."""
    graph.checked()
    for table in {source.table for source in graph.mapping.sources} & schemas.keys():
        actual_types = dict(graph.tables[table].dtypes)
        for field in StructType.fromDDL(schemas[table]):
            declared = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != declared:
                raise MappingError(
                    f"{table}.{field.name} is declared {declared} but is {actual}"
                )
    key_counts = graph.vertices().groupBy("label", "key").count()
    invalid = key_counts.where("count > 1 OR key IS NULL").first()
    if invalid is not None:
        raise MappingError(
            f"{invalid['count']} rows of {invalid['label']} have the key {invalid['key']}"
        )


def write_clean_graph(graph: PropertyGraph, store: Store) -> DataFrame:
    """Write ``vertices``, valid ``edges`` and a ``quarantine`` table, then read back their counts.

    Each quarantined row has an ``_outcome`` and the number of source rows it represents in
    ``_copies``. Returns the ``row_count`` per ``label`` and ``outcome``.
    """
    sources = graph.mapping.edges
    edges = graph.union(
        sources, EDGE_COLUMNS, [_classify_edges(graph, source) for source in sources]
    )
    with store.commit() as txn:
        vertices = _write_vertices(txn, graph, graph.vertices(), repeats=False)
        table_columns = {"edges": graph.edges().columns, "quarantine": edges.columns}
        destination = expr("if(_outcome = 'stored', 'edges', 'quarantine')")
        txn.split(
            with_half_size_partitions(edges),
            destination,
            table_columns,
            partition_by=["type"],
        )
    outcome_dfs = [
        vertices.selectExpr("label", "'stored' AS outcome", "1L AS _copies"),
        store.read("edges").selectExpr(
            "type AS label", "'stored' AS outcome", "1L AS _copies"
        ),
        store.read("quarantine").selectExpr(
            "type AS label", "_outcome AS outcome", "_copies"
        ),
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("label", "outcome")
        .agg(F.sum("_copies").alias("row_count"))
    )


def _classify_edges(graph: PropertyGraph, source: EdgeSource) -> DataFrame:
    # A null foreign key in a vertex table means there is no edge, so it isn't quarantined.
    is_vertex_table = any(
        vertex.table == source.table for vertex in graph.mapping.vertices
    )
    source_df = graph.table_rows(source, null_ends=not is_vertex_table)
    edges = source_df.selectExpr(*graph.projection(source))
    hubs = graph.hubs(source)
    if source.repeats:
        edges = graph.without_copies(edges, source, hubs)
    else:
        edges = edges.selectExpr("*", "1L AS _rows")
    edges = graph.with_dangling(edges, source, hubs)
    edges = graph.reprojected(edges, source, "_rows", "_dangling")
    outcome_sql = """CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
                    WHEN _dangling THEN 'dangling' ELSE 'stored' END"""
    return edges.selectExpr(
        "* EXCEPT (_rows, _dangling)",
        f"stack(2, {outcome_sql}, 1L, 'repeat', _rows - 1) AS (_outcome, _copies)",
    ).where("_copies > 0")


def write_subgraph(graph: PropertyGraph, vertex_keys: DataFrame, store: Store) -> None:
    """Write the subgraph induced by the given ``label`` and ``key`` pairs, deduplicating edges."""
    keys = vertex_keys.select("label", "key").distinct()
    vertices = graph.vertices()
    selected = vertices.join(keys, ["label", "key"], "left_semi").select(
        *map(quoted, vertices.columns)
    )
    with store.commit() as txn:
        written = _write_vertices(txn, graph, selected, repeats=False)
        edge_dfs = []
        for source in graph.mapping.edges:
            edges = _filter_by_endpoints(
                graph.frame(source), source, written, "left_semi"
            )
            edge_dfs.append(edges.distinct() if source.repeats else edges)
        _write_edges(txn, graph, edge_dfs)


def detach_delete(
    graph: PropertyGraph, condition: Column | str, store: Store
) -> DataFrame:
    """Write the graph without the vertices matching ``condition`` or their incident edges.

    Returns the number of elements ``removed`` and ``remaining`` per ``label``.
    """
    should_delete = (
        expr(condition) if isinstance(condition, str) else condition
    ).eqNullSafe(True)
    deleted = graph.vertices().where(should_delete)
    edge_dfs = [
        _filter_by_endpoints(graph.frame(s), s, deleted, "left_anti")
        for s in graph.mapping.edges
    ]
    with store.commit() as txn:
        vertices = _write_vertices(
            txn, graph, graph.vertices().where(~should_delete), repeats=True
        )
        edges = _write_edges(txn, graph, edge_dfs)
    remaining = (
        vertices.select("label")
        .union(edges.select("type"))
        .selectExpr("label", "1L AS kept")
    )
    return (
        union_all([count_elements(graph), remaining])
        .groupBy("label")
        .agg(
            expr("sum(elements) - count(kept) AS removed"),
            expr("count(kept) AS remaining"),
        )
    )


def merge_vertices(
    graph: PropertyGraph, label: str, components: DataFrame, store: Store
) -> None:
    """Write the graph with a label's vertices merged using an ``id`` to ``component`` mapping.

    Array properties are unioned and deduplicated; other properties take the first non-null value
    in key order. Edges are deduplicated and then remapped to the merged vertices, and dangling
    edges are dropped.
    """
    source = graph.source(label)
    vertices = graph.frame(source).join(components.toDF("key", "_group"), "key", "left")
    normalised_arrays, merge_aggs = {}, []
    for name, data_type in graph.property_types([source]).items():
        column = col(quoted(name))
        if isinstance(data_type, ArrayType):
            normalised_arrays[name] = _to_sorted_set(coalesce(column, array()))
            merge_aggs.append(_to_sorted_set(flatten(collect_set(column))).alias(name))
        else:
            merge_aggs.append(
                min_by(column, when(column.isNotNull(), col("key"))).alias(name)
            )
    merged = (
        vertices.where("_group IS NOT NULL")
        .groupBy("_group", "label")
        .agg(min_by("id", "key").alias("id"), F.min("key").alias("key"), *merge_aggs)
    )
    other_dfs = [
        graph.frame(other) for other in graph.mapping.vertices if other is not source
    ]
    all_vertices = union_all(
        [
            vertices.where("_group IS NULL").withColumns(normalised_arrays),
            merged,
            *other_dfs,
        ]
    )

    key_mapping = vertices.selectExpr("key", "coalesce(_group, key) AS _new")
    edge_dfs = [
        _remap_edge_endpoints(graph, s, label, key_mapping) for s in graph.mapping.edges
    ]
    with store.commit() as txn:
        _write_vertices(txn, graph, all_vertices.drop("_group"), repeats=False)
        _write_edges(txn, graph, edge_dfs)


def _to_sorted_set(array_col: Column) -> Column:
    return sort_array(array_distinct(array_compact(array_col)))


def _remap_edge_endpoints(
    graph: PropertyGraph, source: EdgeSource, label: str, key_mapping: DataFrame
) -> DataFrame:
    edges = graph.distinct_frame(source)
    hubs = graph.hubs(source)
    edge_key_cols = ["key", "src", "dst"]
    for endpoint, key_col, id_col in (
        (source.start, "src", "start_id"),
        (source.end, "dst", "end_id"),
    ):
        if endpoint.label == label:
            new_id = concat(lit(f"{label}:"), "_new")
            lookup = key_mapping.selectExpr(
                f"{force_shuffle_key('key')} AS {key_col}", "_new"
            )
            edges = hubs.join(edges, lookup, key_col, "inner", by=edge_key_cols)
            edges = edges.withColumns({key_col: col("_new"), id_col: new_id}).drop(
                "_new"
            )
        else:
            keys = graph.vertices(endpoint.label).selectExpr(f"key AS {key_col}")
            edges = hubs.join(edges, keys, key_col, "left_semi", by=edge_key_cols)
    return edges.select(*map(quoted, graph.frame(source).columns))


def _filter_by_endpoints(
    edges: DataFrame, source: EdgeSource, vertices: DataFrame, how: str
) -> DataFrame:
    filtered = edges
    for endpoint, key_col in ((source.start, "src"), (source.end, "dst")):
        keys = vertices.where(f"label = '{endpoint.label}'").selectExpr(
            f"key AS {key_col}"
        )
        filtered = filtered.join(keys, key_col, how)
    return filtered.select(*map(quoted, edges.columns))


def _write_vertices(
    txn: StoreTransaction, graph: PropertyGraph, vertices: DataFrame, repeats: bool
) -> DataFrame:
    txn.notes["mapping"] = asdict(_build_stored_mapping(graph.mapping, repeats))
    return txn.replace("vertices", vertices, partition_by=["label"])


def _write_edges(
    txn: StoreTransaction, graph: PropertyGraph, edge_dfs: list[DataFrame]
) -> DataFrame:
    edges = graph.union(graph.mapping.edges, EDGE_COLUMNS, edge_dfs)
    return txn.replace("edges", edges, partition_by=["type"])


def _build_stored_mapping(mapping: GraphMapping, repeats: bool) -> GraphMapping:
    """Build an equivalent mapping over the stored ``vertices`` and ``edges`` tables."""
    if any(source.label_column for source in mapping.sources):
        raise MappingError("only a graph with declared labels can be stored by label")
    vertices = [
        VertexSource(
            s.label, "vertices", "key", list(s.properties), f"label = '{s.label}'"
        )
        for s in mapping.vertices
    ]
    edges = [
        EdgeSource(
            s.label,
            "edges",
            End(s.start.label, "src"),
            End(s.end.label, "dst"),
            key="key" if s.key else None,
            properties=list(s.properties),
            where=f"type = '{s.label}' AND start_label = '{s.start.label}'",
            repeats=repeats and s.repeats,
        )
        for s in mapping.edges
    ]
    return replace(mapping, vertices=vertices, edges=edges)
