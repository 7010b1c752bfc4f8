"""Condensation of a directed graph into a DAG, and topological levels of a DAG.

Both need one superstep per hop. Graphs that prove too deep are contracted: low-degree vertices are
replaced with shortcut arcs between their neighbours, and their results are backfilled from those
neighbours. Each pass shrinks chains, trees and ladders by a constant factor, regardless of length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from edgewise.algorithms.components import StepLimitExceeded, strong_components
from edgewise.plans.frames import union_all
from edgewise.plans.network import outer_join_by_id, gather, network_of, relabel_arcs
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import skew_safe_join

_STEPS_BEFORE_CONTRACTING = 96
# Contraction continues while each pass removes at least this fraction of the vertices.
_MIN_CONTRACTION_RATIO = 0.08


class Condensation(NamedTuple):
    """A DAG of strongly connected components (SCCs), each identified by its smallest vertex id.

    ``members`` maps each ``id`` other than that smallest one to its SCC (``unit``). ``cyclic``
    holds the ``id`` of each SCC with a cycle or self-loop, and ``arcs`` the distinct arcs between
    SCCs.
    """

    members: DataFrame
    cyclic: DataFrame
    arcs: DataFrame


class _Bypass(NamedTuple):
    """Incoming and outgoing arcs of the vertices removed in one contraction pass."""

    entering: DataFrame
    leaving: DataFrame


def condense(arcs: DataFrame, steps: int = _STEPS_BEFORE_CONTRACTING) -> Condensation:
    """Build the condensation of a directed graph. Parallel arcs and self-loops are allowed."""
    arcs = stage(arcs.select("src", "dst").distinct())
    members = _find_scc_members(arcs.where("src != dst"), max(steps, 1)).where(
        "id != unit"
    )
    scc_arcs = stage(relabel_arcs(arcs, members).distinct())
    cyclic = scc_arcs.where("src = dst").selectExpr("src AS id")
    return Condensation(members, cyclic, scc_arcs.where("src != dst"))


def condensation_levels(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, its SCC (``unit``) and that SCC's ``level`` in the condensation."""
    dag = condense(arcs)
    membership = vertices.join(dag.members, "id", "left").selectExpr(
        "id", "coalesce(unit, id) unit"
    )
    with_levels = skew_safe_join(
        membership, topological_levels(dag.arcs).toDF("unit", "level"), "unit", "left"
    )
    return with_levels.selectExpr("id", "unit", "coalesce(level, 0) AS level")


def topological_levels(
    arcs: DataFrame, steps: int = _STEPS_BEFORE_CONTRACTING
) -> DataFrame:
    """Compute the ``level`` of each ``id`` in a DAG: the length of the longest path to it.

    A vertex sends its level once all its predecessors have sent theirs. After ``steps`` supersteps,
    the remaining graph is contracted. Raises ``ValueError`` if the graph has a cycle.
    """
    remaining = stage(_with_base_level_arcs(arcs, 1))
    resolved, bypasses = [], []
    while True:
        state = _propagate_levels(remaining, steps)
        if not state.metrics["waiting"]:
            break
        resolved.append(state.rows.where("waiting < 0"))
        pending = state.rows.where("waiting >= 0")
        pending_arcs = skew_safe_join(
            remaining, pending.selectExpr("id AS src"), "src", "left_semi"
        )
        base_level_arcs = pending.selectExpr("id AS dst", "level AS length")
        remaining = _contract_graph(
            union_all([pending_arcs, base_level_arcs]), steps, bypasses
        )

    known_levels = stage(union_all([*resolved, state.rows]).select("id", "level"))
    backfilled: list[DataFrame] = []
    for incoming, _ in reversed(bypasses):
        predecessors = skew_safe_join(
            incoming,
            union_all([known_levels, *backfilled]).toDF("src", "level"),
            "src",
            "left",
        )
        longest_paths = predecessors.groupBy("dst").agg(
            expr("max(coalesce(level, 0) + length)")
        )
        backfilled = [
            stage(union_all([*backfilled, longest_paths.toDF("id", "level")]))
        ]
    return union_all([known_levels, *backfilled])


def _find_scc_members(arcs: DataFrame, steps: int) -> DataFrame:
    """Map vertices to their SCCs, contracting the graph if the step limit is exceeded.

    A bypassed vertex belongs to an SCC if it has both a predecessor and a successor in it.
    """
    bypasses: list[_Bypass] = []
    try:
        return strong_components(arcs, steps).toDF("id", "unit")
    except StepLimitExceeded:
        contracted = _contract_graph(
            _with_base_level_arcs(arcs, 0), steps, bypasses, loops=False
        )
    members = _find_scc_members(contracted.where("src IS NOT NULL"), 2 * steps)
    for incoming, outgoing in reversed(bypasses):
        neighbour_dfs = incoming.dropna().select("dst", "src"), outgoing.select(
            "src", "dst"
        )
        predecessor_sccs, successor_sccs = (
            skew_safe_join(df.toDF("own", "id"), members, "id", "left").selectExpr(
                "own", "nvl(unit, id)"
            )
            for df in neighbour_dfs
        )
        members = stage(members.union(predecessor_sccs.intersect(successor_sccs)))
    min_ids = stage(members.groupBy("unit").agg(expr("least(unit, min(id)) AS name")))
    relabelled = skew_safe_join(members.where("id != unit"), min_ids, "unit").drop(
        "unit"
    )
    return stage(relabelled.union(min_ids).toDF("id", "unit"))


def _with_base_level_arcs(arcs: DataFrame, length: int) -> DataFrame:
    """Set each arc's ``length`` and add a null-source arc per vertex holding its minimum level."""
    base_level_arcs = arcs.selectExpr(
        "explode(array(src, dst)) AS dst", "0 AS length"
    ).distinct()
    return union_all(
        [arcs.selectExpr("src", "dst", f"{length} AS length"), base_level_arcs]
    )


def _propagate_levels(arcs: DataFrame, steps: int) -> SavedFrame:
    """Return each ``id``'s current ``level`` and pending in-degree (``waiting``, -1 once it has sent)."""
    metrics = {"ready": "count_if(waiting = 0)", "waiting": "count_if(waiting > 0)"}
    incoming = arcs.withColumnRenamed("dst", "id")
    initial_state = gather(
        incoming, level="max(if(src IS NULL, length, 0))", waiting="count(src)"
    )
    with network_of(arcs.where("src IS NOT NULL")) as graph:
        state = graph.advance(initial_state, **metrics)
        for _ in range(max(steps, 1)):
            if not state.metrics["waiting"]:
                break
            if not state.metrics["ready"]:
                raise ValueError(
                    "a graph with a cycle has no levels; condense it first"
                )
            messages = graph.send(state.rows.where("waiting = 0"))
            joined = outer_join_by_id(
                state.rows,
                gather(messages, arcs="count(1)", offer="max(level + length)"),
            )
            waiting_expr = "if(waiting > 0, waiting - coalesce(arcs, 0), -1) AS waiting"
            updated = joined.selectExpr(
                "id", "greatest(level, offer) AS level", waiting_expr
            )
            state = graph.advance(updated, **metrics)
    return state


def _contract_graph(
    arcs: DataFrame,
    target_vertex_count: int,
    bypasses: list[_Bypass],
    loops: bool = True,
) -> DataFrame:
    """Contract the graph until it reaches ``target_vertex_count`` or a pass removes too few vertices.

    Returns the remaining arcs and appends each pass to ``bypasses``. Bypassing a vertex on a
    2-cycle creates a self-loop, which is dropped if ``loops`` is false.
    """
    metrics = {"vertices": "count_if(src IS NULL)", "arcs": "count(src)"}
    remaining = save(arcs.select("src", "dst", "length"), **metrics)
    while (
        remaining.metrics["arcs"]
        and remaining.metrics["vertices"] > target_vertex_count
    ):
        previous_count = remaining.metrics["vertices"]
        bypassable = _find_bypassable_vertices(remaining.rows, len(bypasses))
        endpoints = remaining.rows.selectExpr(
            "*", "stack(2, dst, true, src, false) AS (id, enters)"
        )
        incident_arcs = stage(
            endpoints.where("id IS NOT NULL").join(bypassable, "id").drop("id")
        )
        incoming, outgoing = (
            incident_arcs.where(predicate).drop("enters")
            for predicate in ("enters", "!enters")
        )
        shortcuts = incoming.join(
            outgoing.toDF("dst", "beyond", "further"), "dst"
        ).selectExpr("src", "beyond AS dst", "length + further AS length")
        if not loops:
            shortcuts = shortcuts.where("src IS DISTINCT FROM dst")
        unaffected_arcs = remaining.rows
        for endpoint in ("dst", "src"):
            unaffected_arcs = unaffected_arcs.join(
                bypassable, coalesce(endpoint, "dst") == col("id"), "left_anti"
            )
        grouped_arcs = union_all([shortcuts, unaffected_arcs]).groupBy("src", "dst")
        remaining = remaining.succeeded_by(
            grouped_arcs.agg(F.max("length").alias("length")), **metrics
        )
        bypasses.append(_Bypass(incoming, outgoing))
        if (
            remaining.metrics["vertices"]
            > (1 - _MIN_CONTRACTION_RATIO) * previous_count
        ):
            break
    return remaining.rows


def _find_bypassable_vertices(arcs: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of vertices that can be bypassed without increasing the arc count."""
    arcs = arcs.where("src IS NOT NULL")
    endpoints = arcs.selectExpr("stack(2, src, true, dst, false) AS (id, leaving)")
    degrees = gather(
        endpoints, ins="double(count_if(NOT leaving))", outs="count_if(leaving)"
    )
    candidates = degrees.where("ins * outs <= ins + outs").select("id")
    conflicts = skew_safe_join(
        skew_safe_join(arcs, candidates.toDF("src"), "src"),
        candidates.toDF("dst"),
        "dst",
    )
    excluded_id_expr = (
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), dst, src) AS id"
    )
    return stage(
        candidates.join(
            conflicts.selectExpr(excluded_id_expr).distinct(), "id", "left_anti"
        )
    )
