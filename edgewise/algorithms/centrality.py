"""Vertex centrality measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.plans.frames import union_all
from edgewise.plans.network import (
    PregelGraph,
    outer_join_by_id,
    gather,
    network_of,
    non_inlined_literal,
)
from edgewise.plans.scratch import SavedFrame
from edgewise.sources.tables import create_local_df

# Compact this many visited-vertex tables into one to keep query plans small in a deep search.
_FOLD_THRESHOLD = 8


def pagerank(
    vertices: DataFrame, arcs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` over a fixed number of iterations.

    Both endpoints of every arc must be in ``vertices``. Each vertex distributes its score in
    proportion to the ``weight`` of its outgoing arcs. Restart mass and the scores of dangling
    vertices are distributed in proportion to each vertex's ``restart``. Both columns default to 1
    if absent. Scores sum to 1, or are all 0 if no vertex has a restart weight.
    """
    weight = "weight" if "weight" in arcs.columns else "1"
    restart = "restart" if "restart" in vertices.columns else "1"
    metrics = {
        "total": "sum(restart)",
        "stranded": "sum(if(strength IS NULL, score, 0))",
    }
    with network_of(arcs, vertices.count()) as graph:
        initial_state = outer_join_by_id(
            vertices.selectExpr("id", f"double({restart}) AS restart"),
            graph.out_totals(strength=f"double(sum({weight}))"),
        )
        state = graph.advance(
            initial_state.selectExpr("*", "restart AS score"), **metrics
        )
        # Scores sum to the total restart weight until they are normalized at the end.
        total = state.metrics["total"]
        for _ in range(iterations if total else 0):
            restart_factor = non_inlined_literal(
                1 - damping + damping * state.metrics["stranded"] / total
            )
            contributions = state.rows.selectExpr("id", "score / strength AS share")
            inflow = gather(graph.send(contributions), inflow=f"sum(share * {weight})")
            score_expr = f"{restart_factor} * restart + {damping!r}D * coalesce(inflow, 0) AS score"
            scored = outer_join_by_id(state.rows, inflow).selectExpr(
                "id", "restart", "strength", score_expr
            )
            state = graph.advance(scored, **metrics)
    return state.rows.selectExpr("id", f"score / {total or 1.0!r}D AS score")


def landmark_betweenness(arcs: DataFrame, landmarks: Sequence[int]) -> DataFrame:
    """Compute each reachable ``id``'s ``betweenness`` over shortest paths from a few landmarks.

    ``landmarks_reaching`` counts the landmarks that reach the vertex, excluding itself. Uses
    Brandes' algorithm (2001): a forward pass counts shortest paths, then a backward pass
    accumulates dependencies level by level. Each landmark has its own columns, so one message per
    arc covers all landmarks. Each level is stored once and is joined only with the next level
    during the backward pass.
    """
    spark = arcs.sparkSession
    if not landmarks:
        return create_local_df(
            spark, [], "id bigint, betweenness double, landmarks_reaching int"
        )
    slots = range(len(landmarks))
    sources = create_local_df(spark, zip(landmarks, slots), "id bigint, slot int")
    with network_of(arcs) as graph:
        initial_path_aggs = {
            f"paths{i}": f"max(if(slot = {i}, 1D, NULL))" for i in slots
        }
        source_level, *levels = _count_shortest_paths(
            graph, gather(sources, **initial_path_aggs), slots
        )
    with network_of(arcs.selectExpr("dst AS src", "src AS dst")) as graph:
        dependencies = _accumulate_dependencies(graph, levels, slots)
    landmark_rows = source_level.rows.selectExpr(
        "id", *(f"double(NULL) AS share{i}" for i in slots)
    )
    return gather(
        union_all([landmark_rows, *dependencies]),
        betweenness=" + ".join(f"coalesce(sum(share{i}), 0)" for i in slots),
        landmarks_reaching=" + ".join(f"int(count(share{i}))" for i in slots),
    )


def _count_shortest_paths(
    graph: PregelGraph, sources: DataFrame, slots: range
) -> list[SavedFrame]:
    """Return the vertices of each BFS level, with ``paths`` counts from landmarks at that distance."""
    path_cols = [f"paths{i}" for i in slots]
    message_aggs = {f"new_{name}": f"sum({name})" for name in path_cols}
    first_visit_aggs = {
        name: f"if(count({name}) = 0, sum(new_{name}), NULL)" for name in path_cols
    }
    visited_aggs = {name: f"max({name})" for name in path_cols}
    is_reached = f"coalesce({', '.join(path_cols)}) IS NOT NULL"
    levels, visited = [], []
    frontier = graph.keep(sources, size="count(1)")
    while frontier.metrics["size"]:
        levels.append(frontier)
        visited.append(frontier)
        count = len(levels)
        while count % _FOLD_THRESHOLD == 0:
            parts = visited[-_FOLD_THRESHOLD:]
            compacted = gather(union_all(part.rows for part in parts), **visited_aggs)
            visited[-_FOLD_THRESHOLD:] = [graph.keep(compacted)]
            for part in parts if count < len(levels) else ():
                part.release()
            count //= _FOLD_THRESHOLD
        messages = gather(graph.send(frontier.rows), **message_aggs)
        candidates = gather(
            union_all([messages, union_all(part.rows for part in visited)]),
            **first_visit_aggs,
        )
        frontier = graph.keep(candidates.where(is_reached), size="count(1)")
    for intermediate in (
        frontier,
        *visited[: len(visited) - len(levels) % _FOLD_THRESHOLD],
    ):
        intermediate.release()
    return levels


def _accumulate_dependencies(
    reverse_graph: PregelGraph, levels: list[SavedFrame], slots: range
) -> list[DataFrame]:
    """Return each BFS level, deepest first, with its vertices' Brandes dependencies (``share``)."""
    path_cols = [f"paths{i}" for i in slots]
    successor_aggs = {f"owed{i}": f"sum((1 + share{i}) / paths{i})" for i in slots}
    dependency_exprs = [f"paths{i} * coalesce(owed{i}, 0) AS share{i}" for i in slots]
    results: list[DataFrame] = []
    for level in reversed(levels):
        if results:
            joined = outer_join_by_id(
                level.rows, gather(reverse_graph.send(results[-1]), **successor_aggs)
            )
        else:
            joined = level.rows.selectExpr(
                "*", *(f"0D AS {name}" for name in successor_aggs)
            )
        level_vertices = joined.where(f"coalesce({', '.join(path_cols)}) IS NOT NULL")
        results.append(
            reverse_graph.keep(
                level_vertices.selectExpr("id", *path_cols, *dependency_exprs)
            ).rows
        )
        level.release()
    return results
