"""Property graph topology: vertex keys, arcs, neighbour pairs and degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, count_if, expr, lit

from edgewise.algorithms.reachability import ReachabilityIndex
from edgewise.graph import PropertyGraph
from edgewise.plans.frames import quoted, union_all
from edgewise.plans.skew import estimate_task_count


def get_vertex_keys(graph: PropertyGraph, label: str, where: str = "true") -> DataFrame:
    """Return a label's vertex keys in an ``id`` column."""
    return graph.vertices(label).where(where).selectExpr("key AS id")


def get_valid_edges(
    graph: PropertyGraph, edge_type: str, once: bool = False
) -> DataFrame:
    """Return the edges of a type whose endpoints both exist, deduplicated if ``once`` is set."""
    source = graph.source(edge_type)
    return graph.attached(
        graph.distinct_frame(source) if once else graph.frame(source), source
    )


def get_single_label_edges(graph: PropertyGraph, *edge_types: str) -> DataFrame:
    """Return non-dangling edges of the given types (all by default) within one vertex label."""
    sources = graph.edge_sources(*edge_types)
    if (
        len(
            {
                endpoint.label
                for source in sources
                for endpoint in (source.start, source.end)
            }
        )
        > 1
    ):
        raise ValueError(
            f"{edge_types} join several labels, whose keys cannot be told apart"
        )
    edge_dfs = [graph.attached(graph.frame(source), source) for source in sources]
    return graph.union(sources, ("key", "src", "dst"), edge_dfs)


def with_reachability(
    graph: PropertyGraph,
    edge_types: Sequence[str],
    pairs: DataFrame,
    forward_col: str = "reaches",
    backward_col: str | None = None,
) -> DataFrame:
    """Flag whether each pair's second vertex is reachable from its first via the given edge types.

    The first two columns must hold vertex keys. For repeated queries, reuse a
    ``ReachabilityIndex`` instead.
    """
    index = ReachabilityIndex.build(get_single_label_edges(graph, *edge_types))
    return index.answer(
        pairs, *map(quoted, pairs.columns[:2]), forward_col, backward_col
    )


def get_distinct_arcs(
    graph: PropertyGraph, edge_type: str, where: str = "true", **aggregates: str
) -> DataFrame:
    """Return distinct (``src``, ``dst``) pairs, excluding self-loops and dangling edges.

    ``where`` filters the edges, and ``aggregates`` maps column names to per-arc SQL aggregates.
    """
    source = graph.source(edge_type)
    edges = graph.frame(source).where(
        f"(start_label != end_label OR src != dst) AND ({where})"
    )
    agg_cols = [expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()]
    arcs = (
        edges.groupBy("src", "dst")
        .agg(count("*").alias("_edges"), *agg_cols)
        .drop("_edges")
    )
    return graph.attached(arcs, source)


def get_undirected_pairs(graph: PropertyGraph, edge_type: str) -> DataFrame:
    """Return distinct pairs of same-label vertices adjacent in either direction (``src < dst``)."""
    source = graph.source(edge_type)
    if source.start.label != source.end.label:
        raise ValueError(
            f"{edge_type} joins two labels, whose keys cannot be told apart"
        )
    edges = graph.frame(source).where("src != dst")
    pairs = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()
    return graph.attached(pairs, source)


class VertexIdEncoder:
    """Encodes vertices as numeric IDs that are unique across labels.

    Numeric IDs hash and shuffle faster than string IDs. They are derived from the key and label,
    so neither encoding nor decoding needs a join.
    """

    def __init__(self, graph: PropertyGraph) -> None:
        self._labels = [source.label for source in graph.mapping.vertices]
        key_bounds = graph.vertices().selectExpr("min(key)", "max(key)").first()
        fits_bigint = all(
            abs(key or 0) < 2**62 // len(self._labels) for key in key_bounds
        )
        self._type = "bigint" if fits_bigint else "decimal(28)"

    def number(self, label_col: str, key_col: str) -> Column:
        """Encode the given label and key columns as a numeric vertex ID."""
        label_cases = " ".join(
            f"WHEN '{name}' THEN {i}" for i, name in enumerate(self._labels)
        )
        id_sql = f"CAST({key_col} AS {self._type}) * {len(self._labels)} + CASE {label_col} {label_cases} END"
        return expr(id_sql)

    def arcs(self, edges: DataFrame) -> DataFrame:
        """Encode edges as numeric ``src`` and ``dst`` IDs."""
        endpoints = self.number("start_label", "src"), self.number("end_label", "dst")
        return edges.select(*endpoints).toDF("src", "dst")

    def text_id(self, id_col: str) -> Column:
        """Decode a numeric ID column back to the string vertex ID."""
        label_index = f"int(pmod({id_col}, {len(self._labels)}))"
        key = expr(f"({id_col} - {label_index}) div {len(self._labels)}")
        return concat_ws(":", lit(self._labels)[expr(label_index)], key)


def degrees(graph: PropertyGraph) -> DataFrame:
    """Compute each vertex's ``out_degree``, ``in_degree`` and number of distinct ``neighbours``.

    A vertex does not count as its own neighbour. Edges are first aggregated by vertex pair, which
    avoids skew on supernodes. The remaining sums combine map-side before the shuffle.
    """
    label_index = {
        source.label: index for index, source in enumerate(graph.mapping.vertices)
    }
    endpoints = union_all(
        graph.attached(graph.frame(source), source).selectExpr(
            f"struct({label_index[source.start.label]} AS label, src AS key) AS a",
            f"struct({label_index[source.end.label]} AS label, dst AS key) AS b",
        )
        for source in graph.mapping.edges
    )
    edge_count = union_all(
        graph.frame(s).select("src") for s in graph.mapping.edges
    ).count()
    pairs = (
        endpoints.selectExpr(
            "least(a, b) AS low", "greatest(a, b) AS high", "a <= b AS rises"
        )
        .selectExpr(
            "low.label l1", "low.key k1", "high.label l2", "high.key k2", "rises"
        )
        .repartition(
            estimate_task_count(graph.spark, edge_count), "l1", "k1", "l2", "k2"
        )
        .groupBy("l1", "k1", "l2", "k2")
        .agg(expr("count_if(rises) AS up"), expr("count_if(NOT rises) AS down"))
    )
    degree_counts = (
        pairs.selectExpr(
            "stack(2, l1, k1, up, down, l2, k2, down, up) AS (label, key, leaving, entering)",
            "l1 != l2 OR k1 != k2 AS is_other",
        )
        .groupBy("label", "key")
        .agg(
            F.sum("leaving").alias("out_degree"),
            F.sum("entering").alias("in_degree"),
            count_if("is_other").alias("neighbours"),
        )
    )
    vertices = union_all(
        graph.frame(source).selectExpr(
            "id", f"{label_index[source.label]} AS label", "key"
        )
        for source in graph.mapping.vertices
    )
    return (
        vertices.join(degree_counts, ["label", "key"], "left")
        .drop("label", "key")
        .fillna(0)
    )


def build_quotient_graph(
    graph: PropertyGraph, edge_type: str, group_col: str
) -> DataFrame:
    """Build the quotient graph by grouping vertices on a property, with null as its own group.

    Returns one row per ``src_group`` and ``dst_group`` with counts of ``arcs``, distinct
    ``senders`` and reciprocated ``mutual_arcs``. ``reciprocity`` is ``mutual_arcs / arcs``.
    """
    vertices = graph.vertices(graph.source(edge_type).start.label)
    # Group by the unordered pair to deduplicate arcs and find their reverses in a single shuffle.
    pairs = (
        graph.edges(edge_type)
        .where("src != dst")
        .groupBy(expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high"))
        .agg(expr("bool_or(src < dst) AS up"), expr("bool_or(src > dst) AS down"))
        .join(
            vertices.selectExpr("key AS low", f"{quoted(group_col)} AS low_group"),
            "low",
        )
        .join(
            vertices.selectExpr("key AS high", f"{quoted(group_col)} AS high_group"),
            "high",
        )
    )
    arcs = pairs.selectExpr(
        "stack(2, up, low, low_group, high_group, down, high, high_group, low_group)"
        " AS (present, src, src_group, dst_group)",
        "up AND down AS mutual",
    )
    return (
        arcs.where("present")
        .groupBy("src_group", "dst_group")
        .agg(
            count("*").alias("arcs"),
            count_distinct("src").alias("senders"),
            count_if("mutual").alias("mutual_arcs"),
        )
        .withColumn("reciprocity", expr("mutual_arcs / arcs"))
    )
