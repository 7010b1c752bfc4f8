"""Connected and strongly connected components of graphs with 64-bit vertex ids."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from edgewise.algorithms.chains import find_directed_chains
from edgewise.plans.frames import union_all
from edgewise.plans.network import (
    PregelGraph,
    filter_arcs_by_vertices,
    outer_join_by_id,
    to_bidirectional_arcs,
    gather,
    network_of,
    relabel_arcs,
)
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import skew_safe_join, with_group_size

_STEPS_BEFORE_CONTRACTING = 16
_SHRINK_THRESHOLD = 0.25

_HASH_SENTINEL = f"{2**63 - 1}L"


class StepLimitExceeded(Exception):
    """Raised when a search would exceed its superstep limit."""


@dataclass
class _StepBudget:
    steps: float

    def spend(self) -> None:
        if self.steps < 1:
            raise StepLimitExceeded
        self.steps -= 1


def connected_components(
    edges: DataFrame, steps: int = _STEPS_BEFORE_CONTRACTING
) -> DataFrame:
    """Label each edge endpoint ``id`` with the smallest id in its connected ``component``.

    The minimum label is propagated for up to ``steps`` supersteps, which is enough for graphs of
    small diameter. If labels have not converged, each is contracted to one vertex and the smaller
    graph is solved recursively. Each round shortens a chain by a constant factor, so the number of
    rounds is logarithmic in its length.
    """
    with network_of(to_bidirectional_arcs(edges.select("src", "dst"))) as graph:
        state = _propagate_min_label(graph, steps)
        labels = state.rows.selectExpr("id", "value AS component")
        if not state.metrics["lowered"]:
            return labels
        # Neighbours' labels differ only if one has an update that has not reached the other yet.
        pending_messages = stage(
            graph.send(state.rows.where("lowered")).select("id", "value").distinct()
        )

    # xxhash64 permutes the 64-bit integers, breaking up runs of ascending ids, which contract slowly.
    cross_label_edges = skew_safe_join(pending_messages, labels, "id").where(
        "value < component"
    )
    contracted = cross_label_edges.selectExpr(
        "xxhash64(value) AS src", "xxhash64(component) AS dst"
    )
    label_mapping = connected_components(contracted.distinct(), steps).toDF(
        "part", "whole"
    )
    joined = skew_safe_join(
        labels.selectExpr("id", "xxhash64(component) AS part"),
        label_mapping,
        "part",
        "left",
    )
    return _relabel_by_min_id(joined.selectExpr("id", "coalesce(whole, part) AS label"))


def _propagate_min_label(graph: PregelGraph, steps: int) -> SavedFrame:
    """Return each vertex's minimum label so far (``value``) and whether the last step ``lowered`` it."""
    metrics = {"lowered": "count_if(lowered)"}
    initial_state = graph.out_totals(value="least(id, min(dst))").selectExpr(
        "*", "value < id AS lowered"
    )
    state = graph.advance(initial_state, **metrics)
    for _ in range(steps):
        if not state.metrics["lowered"]:
            break
        messages = gather(graph.send(state.rows.where("lowered")), heard="min(value)")
        updated = outer_join_by_id(state.rows.drop("lowered"), messages).selectExpr(
            "id",
            "least(value, heard) AS value",
            "coalesce(heard < value, false) AS lowered",
        )
        state = graph.advance(updated, **metrics)
    return state


def strong_components(arcs: DataFrame, max_steps: float = inf) -> DataFrame:
    """Label each ``id`` on a cycle with the smallest id in its strongly connected ``component``.

    Vertices not on a cycle may be omitted or returned as singletons. A chain of vertices with
    in-degree and out-degree 1 lies on a cycle entirely or not at all, so it is contracted to one
    vertex. Other deep structures need one superstep per hop, and ``StepLimitExceeded`` is raised
    after ``max_steps``.
    """
    arcs = stage(arcs.select("src", "dst"))
    chains = find_directed_chains(arcs)
    ring_vertices = chains.where("run IS NULL").selectExpr("id AS src")
    contracted = relabel_arcs(
        arcs.join(ring_vertices, "src", "left_anti"), chains.where("run != id")
    )
    labels = _label_strong_components(
        contracted.where("src != dst"), _StepBudget(max_steps)
    )
    cyclic = stage(
        with_group_size(labels, "label", "size").where("size > 1").drop("size")
    )
    chain_members = skew_safe_join(
        chains.where("run != id"), cyclic.toDF("run", "label"), "run"
    )
    results = [cyclic, chain_members.drop("run")]
    if not ring_vertices.isEmpty():
        ring_components = connected_components(
            arcs.join(ring_vertices, "src", "left_semi")
        )
        results.append(ring_components.selectExpr("id", "xxhash64(component) AS label"))
    return _relabel_by_min_id(union_all(results))


def _label_strong_components(arcs: DataFrame, budget: _StepBudget) -> DataFrame:
    """Assign each strongly connected component a ``label``: its minimum propagated ``id`` hash.

    Each pass trims sources and sinks, then colours every vertex with the minimum hash that reaches
    it and the minimum hash it can reach. If the two match, the vertex belongs to that hash's
    component. Only arcs between unresolved vertices with the same pair of hashes can still lie on
    a cycle, so only those are kept for the next pass.

    A hub's component often covers most of the graph. If there are hubs, the first pass therefore
    propagates only the hash of the best-connected vertex, updating any other vertex at most twice.
    """
    remaining, results = save(arcs), []
    while True:
        arcs = remaining.rows
        bidirectional_arcs = arcs.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
        )
        with network_of(bidirectional_arcs) as graph:
            trimmed = _trim_dead_ends(graph, budget)
            if trimmed.metrics["dead"]:
                remaining = remaining.succeeded_by(
                    filter_arcs_by_vertices(arcs, trimmed.rows)
                )
                trimmed.release()
                continue
            is_seed = (
                _is_pivot(trimmed.rows) if graph.has_hubs and not results else lit(True)
            )
            colours = _propagate_colours(
                graph, trimmed.rows.withColumn("moving", is_seed), budget
            )
        is_resolved = expr(f"ahead = behind AND ahead != {_HASH_SENTINEL}")
        results.append(colours.where(is_resolved).selectExpr("id", "ahead AS label"))
        unresolved = colours.where(~is_resolved).select("id", "ahead", "behind")
        if unresolved.isEmpty():
            remaining.release()
            return union_all(results)
        arcs = skew_safe_join(arcs, unresolved.withColumnRenamed("id", "src"), "src")
        arcs = skew_safe_join(
            arcs, unresolved.withColumnRenamed("id", "dst"), ["dst", "ahead", "behind"]
        )
        remaining = remaining.succeeded_by(arcs.select("src", "dst"))


def _trim_dead_ends(graph: PregelGraph, budget: _StepBudget) -> SavedFrame:
    """Iteratively remove vertices with no incoming or no outgoing arcs.

    Stops early, with a nonzero ``dead`` metric, once few enough vertices remain to justify
    rebuilding a smaller graph.
    """
    is_dead_end = "ins = 0 OR outs = 0"
    metrics = {"dead": f"count_if({is_dead_end})", "left": "count(1)"}
    degrees = graph.out_totals(ins="count_if(NOT forward)", outs="count_if(forward)")
    state = graph.advance(degrees, **metrics)
    rebuild_threshold = _SHRINK_THRESHOLD * state.metrics["left"]
    while state.metrics["dead"] and state.metrics["left"] > rebuild_threshold:
        budget.spend()
        removal_messages = graph.send(state.rows.where(is_dead_end))
        decrements = gather(
            removal_messages,
            lost_ins="count_if(forward)",
            lost_outs="count_if(NOT forward)",
        )
        degrees = outer_join_by_id(
            state.rows.where(f"NOT ({is_dead_end})"), decrements
        ).selectExpr(
            "id",
            "ins - coalesce(lost_ins, 0) AS ins",
            "outs - coalesce(lost_outs, 0) AS outs",
        )
        state = graph.advance(degrees.where("ins IS NOT NULL"), **metrics)
    return state


def _is_pivot(degrees: DataFrame) -> Column:
    return col("id") == lit(
        degrees.selectExpr("max(struct(ins * outs, id)).id").first()[0]
    )


def _propagate_colours(
    graph: PregelGraph, vertices: DataFrame, budget: _StepBudget
) -> DataFrame:
    metrics = {"moving": "count_if(moving)"}
    initial_colour = f"if(moving, xxhash64(id), {_HASH_SENTINEL})"
    initial_state = vertices.selectExpr(
        "id", f"{initial_colour} AS ahead", f"{initial_colour} AS behind", "moving"
    )
    state = graph.advance(initial_state, **metrics)
    while state.metrics["moving"]:
        budget.spend()
        active = graph.last_written.where("moving")
        messages = gather(
            graph.send(active),
            new_ahead="min(ahead) FILTER (WHERE NOT forward)",
            new_behind="min(behind) FILTER (WHERE forward)",
        )
        has_decreased = "coalesce(new_ahead < ahead OR new_behind < behind, false)"
        updated = outer_join_by_id(*graph.addressed(state.rows, active, messages))
        updated = updated.where("ahead IS NOT NULL").selectExpr(
            "id",
            "least(ahead, new_ahead) AS ahead",
            "least(behind, new_behind) AS behind",
            f"moving OR {has_decreased} AS changed",
            f"{has_decreased} AS moving",
        )
        state = graph.amend(updated, **metrics)
    return state.rows


def cluster_by_shared_value(id_values: DataFrame, max_ids_per_value: int) -> DataFrame:
    """Return the connected components of ids linked by a shared ``value``.

    Values shared by more than ``max_ids_per_value`` ids are too common to be identifying and are
    ignored. Each id is linked to the smallest id with the same value rather than pairwise, which
    needs only one edge per (id, value) pair.
    """
    distinct_pairs = stage(id_values.select("id", "value").distinct())
    value_stats = distinct_pairs.groupBy("value").agg(
        count("*").alias("holders"), F.min("id").alias("dst")
    )
    shared_values = value_stats.where(f"holders BETWEEN 2 AND {max_ids_per_value}")
    return connected_components(
        skew_safe_join(distinct_pairs, shared_values, "value").selectExpr(
            "id AS src", "dst"
        )
    )


def with_singletons(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Return each vertex's ``component`` and its ``size``, treating unlisted vertices as singletons."""
    joined = vertices.join(
        with_group_size(components, "component", "size"), "id", "left"
    )
    return joined.selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) size"
    )


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
    return stage(skew_safe_join(labels, min_ids, "label").select("id", "component"))
