"""Spanning forests, and cut vertices (articulation points) and bridges.

Both algorithms take a logarithmic number of passes, regardless of the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from edgewise.algorithms.components import connected_components
from edgewise.algorithms.hierarchy import find_roots, rank_lists
from edgewise.plans.frames import union_all
from edgewise.plans.network import to_bidirectional_arcs, gather, relabel_arcs
from edgewise.plans.ordering import NextValue, with_ordered_scans
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import SALT, SaltedKeys, hot_rows, skew_safe_join


def minimum_forest(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` of the minimum spanning forest, with a vertex identifying its ``tree``.

    Edges have ``src``, ``dst`` and an ``edge`` struct used as the sort key; equal structs are
    duplicates. Each pass of Boruvka's algorithm selects the minimum edge of every vertex and
    contracts the resulting trees into the vertices of the next pass.
    """
    remaining = save(_min_edge_per_pair(edges), edges="count(1)")
    passes = []
    while remaining.metrics["edges"]:
        min_edges = _min_edge_per_vertex(remaining)
        # If both endpoints select an edge, assign it to the larger id so the smaller is a root.
        selected = min_edges.groupBy("edge").agg(
            expr("max(struct(id, dst AS parent)) AS ends")
        )
        selected = stage(selected.select("edge", "ends.*"))
        parents = selected.selectExpr(
            "stack(2, id, parent, parent, NULL) AS (id, parent)"
        )
        roots = stage(
            find_roots(gather(parents, parent="max(parent)")).select("id", "root")
        )
        passes.append((selected, roots))
        contracted = _min_edge_per_pair(relabel_arcs(remaining.rows, roots))
        remaining = remaining.succeeded_by(contracted, edges="count(1)")

    forest = [remaining.rows.selectExpr("edge", "src AS tree")]
    trees = None
    for selected, roots in reversed(passes):
        if trees is not None:
            merged = skew_safe_join(roots, trees.toDF("root", "tree"), "root", "left")
            roots = stage(merged.selectExpr("id", "coalesce(tree, root) AS root"))
        trees = roots.toDF("id", "tree")
        forest.append(selected.join(trees, "id").select("edge", "tree"))
    return stage(union_all(forest))


def _min_edge_per_vertex(edges: SavedFrame) -> DataFrame:
    """Return each vertex's minimum edge.

    Large inputs are repartitioned and pre-aggregated, because ``min`` over a struct requires a
    sort and a file split of a large table is too big to sort in one task.
    """
    arcs = to_bidirectional_arcs(edges.rows).withColumnRenamed("src", "id")
    arc_count = 2 * edges.metrics["edges"]
    min_edge_sql = "min(struct(edge, dst))"
    if arc_count > hot_rows(arcs.sparkSession):
        salted_groups = (
            SaltedKeys.of(arcs, "id")
            .deal(arcs, arc_count, "id", by=["dst"])
            .groupBy("id", SALT)
        )
        arcs = salted_groups.agg(expr(f"{min_edge_sql} AS pick")).select("id", "pick.*")
    return gather(arcs, pick=min_edge_sql).select("id", "pick.*")


def _min_edge_per_pair(edges: DataFrame) -> DataFrame:
    pair = expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high")
    return (
        edges.where("src != dst")
        .groupBy(*pair)
        .agg(F.min("edge"))
        .toDF("src", "dst", "edge")
    )


def cut_vertices(pairs: DataFrame) -> DataFrame:
    """Return the effect of removing each non-isolated ``id``, and its ``bridges_to`` neighbours.

    Removal splits its component into ``pieces``, with ``cut_off`` vertices outside the largest.
    Pairs must have ``src < dst``. Following Tarjan and Vishkin (1985), an Euler tour of a spanning
    forest maps subtrees to intervals. A tree edge is a *fence* if no edge leads from the child's
    subtree to outside the parent's subtree. The non-fence tree edges and the cross edges connect
    exactly the biconnected components, each minus its head vertex (Dong, Wang, Gu and Sun, 2023).
    """
    pairs = stage(pairs)
    tree = save(
        _compute_euler_tour(_build_spanning_forest(pairs)),
        longest="coalesce(max(last), 0)",
    )
    positions = tree.rows.selectExpr("id", "struct(parent, first, last) AS place")
    with_positions = skew_safe_join(
        skew_safe_join(pairs, positions.toDF("src", "a"), "src"),
        positions.toDF("dst", "b"),
        "dst",
    )
    non_tree_edges = stage(
        with_positions.where(
            "a.parent IS DISTINCT FROM dst AND b.parent IS DISTINCT FROM src"
        )
    )

    children = stage(
        skew_safe_join(tree.rows, positions.toDF("parent", "above"), "parent")
        .join(
            _compute_low_high(tree.rows, non_tree_edges, tree.metrics["longest"]),
            "id",
            "left",
        )
        .selectExpr(
            *("id", "parent", "(last - first + 1) div 2 AS size"),
            "coalesce(low >= above.first AND high <= above.last, true) AS fence",
            "coalesce(low >= first AND high <= last, true) AS bridge",
        )
    )
    skeleton = children.where("NOT fence").selectExpr("id AS src", "parent AS dst")
    cross_edges = non_tree_edges.where("a.last < b.first OR b.last < a.first").select(
        "src", "dst"
    )
    components = connected_components(skeleton.union(cross_edges))
    component_edges = relabel_arcs(
        children.selectExpr("id AS src", "parent AS dst", "parent", "size"), components
    )
    pieces = (
        component_edges.where("src != dst")
        .groupBy("parent", "src")
        .agg(F.sum("size").alias("size"))
    )

    bridges = children.where("bridge").selectExpr(
        "stack(2, id, parent, parent, id) AS (id, other)"
    )
    vertex_stats = [
        tree.rows.select("id", "members"),
        pieces.selectExpr("parent AS id", "size"),
        bridges,
    ]
    return gather(
        union_all(vertex_stats),
        below="count(size)",
        largest="max(size)",
        others="max(members) - 1",
        rest="max(members) - 1 - coalesce(sum(size), 0)",
        bridges_to="sort_array(collect_list(other))",
    ).selectExpr(
        "id",
        "below + int(rest > 0) AS pieces",
        "others - greatest(largest, rest) AS cut_off",
        "bridges_to",
    )


def _build_spanning_forest(pairs: DataFrame) -> DataFrame:
    """Build an arbitrary spanning forest.

    Attaching vertices to their highest-degree neighbour first leaves few trees to merge.
    """
    degrees = stage(
        gather(pairs.selectExpr("explode(array(src, dst)) AS id"), degree="count(1)")
    )
    with_degrees = skew_safe_join(
        skew_safe_join(pairs, degrees.toDF("src", "a"), "src"),
        degrees.toDF("dst", "b"),
        "dst",
    )
    # A parent has a higher degree, or a higher id on ties, so parent pointers cannot form a cycle.
    oriented = with_degrees.selectExpr(
        "if(a <= b, src, dst) AS id",
        "if(a <= b, dst, src) AS parent",
        "greatest(a, b) AS degree",
    )
    parent_candidates = union_all([oriented, degrees.select("id")])
    parents = stage(gather(parent_candidates, parent="max_by(parent, degree)"))
    roots = stage(find_roots(parents).select("id", "root"))

    with_roots = skew_safe_join(
        skew_safe_join(pairs, roots.toDF("src", "a"), "src"),
        roots.toDF("dst", "b"),
        "dst",
    )
    inter_tree_edges = minimum_forest(
        with_roots.selectExpr("a src", "b dst", "struct(a, b, src, dst) AS edge")
    )
    trees = inter_tree_edges.selectExpr(
        "explode(array(edge.a, edge.b)) AS root", "tree"
    ).distinct()
    parent_edges = skew_safe_join(
        parents.where("parent IS NOT NULL").join(roots, "id"), trees, "root", "left"
    )
    intra_tree_edges = parent_edges.selectExpr(
        "id AS src", "parent AS dst", "coalesce(tree, root) AS tree"
    )
    return stage(
        intra_tree_edges.union(inter_tree_edges.select("edge.src", "edge.dst", "tree"))
    )


def _compute_euler_tour(forest: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``tree``, tree size (``members``), ``parent`` and tour interval.

    A vertex's descendants are those whose ``first`` lies between its own ``first`` and ``last``.
    The tour exits a vertex by the edge after the incoming one, and is ranked by pointer doubling.
    """
    adjacency = with_ordered_scans(
        to_bidirectional_arcs(forest), ["src"], ["dst"], following=NextValue("dst")
    )
    first_neighbours = (
        to_bidirectional_arcs(forest)
        .where("src != tree")
        .groupBy("src")
        .agg(F.min("dst").alias("wrap"))
    )
    successor_sql = "coalesce(following, wrap)"
    tour_links = skew_safe_join(adjacency, first_neighbours, "src", "left").selectExpr(
        "struct(dst AS start, src AS end) AS id",
        f"if({successor_sql} IS NULL, NULL, struct(src AS start, {successor_sql} AS end)) AS parent",
    )
    pair = expr("least(id.start, id.end)"), expr("greatest(id.start, id.end)")
    non_roots = stage(
        rank_lists(tour_links, 2 * forest.count())
        .groupBy(*pair, col("root.end").alias("tree"))
        .agg(
            expr("max_by(id, depth) down"),
            expr("min(depth) up"),
            expr("max(depth) entry"),
        )
        .selectExpr(
            "down.end id", "tree", "down.start parent", "up + 1 first", "entry + 1 last"
        )
    )
    tree_sizes = non_roots.groupBy("tree").agg(expr("count(1) + 1 AS members"))
    roots = tree_sizes.selectExpr(
        "*", "tree AS id", "0L AS first", "2 * members - 1 AS last"
    )
    return union_all([skew_safe_join(non_roots, tree_sizes, "tree"), roots])


def _compute_low_high(
    tree: DataFrame, non_tree_edges: DataFrame, longest: int
) -> DataFrame:
    """Return the ``low`` and ``high`` tour positions reached by each subtree's non-tree edges.

    Positions are pre-aggregated into aligned power-of-two spans. An interval is covered by at most
    two spans of each length, so a single join answers all range queries.
    """
    aggregations = {"low": "min(low)", "high": "max(high)"}
    endpoints = non_tree_edges.selectExpr(
        "stack(2, src, b.first, dst, a.first) AS (id, to)"
    )
    vertex_bounds = gather(endpoints, low="min(to)", high="max(to)").join(tree, "id")
    spans = (
        vertex_bounds.selectExpr(
            "*", f"explode(sequence(0, {longest.bit_length()})) AS level"
        )
        .groupBy("tree", "level", expr("shiftright(first, level) AS span"))
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregations.items()
            )
        )
    )
    span_bounds = (
        "shiftright(first - 1, level) + 1 AS leftmost",
        "shiftright(last, level) - 1 rightmost",
    )
    query_spans = (
        tree.selectExpr(
            "*", "explode(sequence(0, length(bin(last - first)) - 1)) AS level"
        )
        .selectExpr("*", *span_bounds)
        .where("leftmost <= rightmost")
        .selectExpr(
            "id", "tree", "level", "array_distinct(array(leftmost, rightmost)) AS span"
        )
        .withColumn("span", explode("span"))
    )
    return gather(
        skew_safe_join(query_spans, spans, ["tree", "level", "span"]), **aggregations
    )
