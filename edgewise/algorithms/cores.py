"""The k-core decomposition."""

from __future__ import annotations

from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.algorithms.chains import find_undirected_chains
from edgewise.plans.blocks import (
    Arrays,
    GraphBlocks,
    SuperstepResult,
    is_integer_column,
    build_hub_port_links,
    assign_ports,
)
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.network import (
    PregelGraph,
    filter_arcs_by_vertices,
    to_bidirectional_arcs,
    gather,
    relabel_arcs,
)
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import hot_rows, skew_safe_join

# Support lost at each position: the prefix sum of ``changes``, expanded to a dense array.
_LOST = """aggregate(
    sort_array(changes),
    struct(CAST(array() AS array<bigint>) AS lost, 0L AS running),
    (so_far, next) -> struct(
        so_far.lost || array_repeat(so_far.running, least(next.at, now) - size(so_far.lost)) lost,
        so_far.running + next.change AS running
    )
).lost"""

# ``support[k - 1]`` counts the neighbours with a bound of at least k. Counts below k are dropped.
_WEAKENED = f"""filter(
    zip_with(support, {_LOST}, (held, lost) -> held - coalesce(lost, 0)),
    (held, position) -> held > position
)"""

_RESULT = ("id", "support[0] AS degree", "now AS core")

_OPEN_SHARE_TO_SHRINK = 0.25
_STEPS_BEFORE_CONTRACTING = 12
_MOST_STEPS_IN_BLOCKS = 200


def core_numbers(pairs: DataFrame) -> DataFrame:
    """Compute the ``degree`` and ``core`` number of each non-isolated ``id``.

    A vertex's upper bound starts at its degree and decreases to the largest k such that k
    neighbours have a bound of at least k (Montresor, De Pellegrini and Miorandi, 2013). Each vertex
    stores these support counts, so only vertices whose bound just decreased send messages. Chains
    and trees of any depth take a logarithmic number of steps. For large graphs, bounds are first
    lowered using ``GraphBlocks``.
    """
    arcs = save(to_bidirectional_arcs(pairs.select("src", "dst")), arcs="count(1)")
    if arcs.metrics["arcs"] > hot_rows(pairs.sparkSession) and is_integer_column(
        arcs.rows, "src"
    ):
        return _converge_in_blocks(arcs)
    return _converge_bounds(arcs)


def _converge_in_blocks(arcs: SavedFrame) -> DataFrame:
    """Lower bounds in blocks, falling back to ``_converge_bounds`` for deep trees and very slow cascades."""
    endpoints = arcs.rows.toDF("id", "far")
    degrees = stage(gather(endpoints, degree="count(1)"))
    max_bound = _max_core_bound(degrees)
    ports_expr = f"int(ceil(degree / {max(hot_rows(endpoints.sparkSession), max_bound, 1)})) AS ports"
    hubs = broadcast_if_small(
        degrees.selectExpr("id", ports_expr).where("ports > 1")
    ).rows
    lanes = build_hub_port_links(hubs).selectExpr(
        "*", f"explode(sequence(1, {max_bound})) AS lane"
    )
    endpoints = union_all(
        [assign_ports(endpoints, hubs).selectExpr("*", "0 AS lane"), lanes]
    )

    with closing(GraphBlocks(endpoints, arcs.metrics["arcs"], ["lane"])) as blocks:
        messages, current_ranges = blocks.start(
            lambda block: _init_block_bounds(block, max_bound)
        ), [1, max_bound]
        for step in range(1, _MOST_STEPS_IN_BLOCKS + 1):
            previous_messages, messages = messages, blocks.step(
                _lower_block_bounds, messages
            )
            previous_messages.release()
            # A bound decrease takes two supersteps to reach a hub's first port.
            previous_ranges, current_ranges = current_ranges, [
                limit for report in messages.metrics["reports"] for limit in report
            ]
            changed_bounds = previous_ranges + current_ranges
            if (
                not changed_bounds
                or step >= _STEPS_BEFORE_CONTRACTING
                and max(changed_bounds) <= 2
            ):
                break
        bounds = degrees.join(
            blocks.read(_extract_block_bounds, messages, "id", "bound"), "id"
        )
        messages.release()
    if not changed_bounds:
        arcs.release()
        return bounds.selectExpr("id", "degree", "int(bound) AS core")
    unconverged = bounds.where(
        f"bound > {min(changed_bounds)} AND bound <= {max(changed_bounds)}"
    )
    incoming_arcs = skew_safe_join(
        arcs.rows, stage(unconverged.selectExpr("id AS dst")), "dst", "left_semi"
    )
    return _converge_bounds(
        arcs.succeeded_by(incoming_arcs, arcs="count(1)"),
        _build_initial_state(bounds, "bound", max_bound),
    )


def _init_block_bounds(block: Arrays, max_bound: int) -> SuperstepResult:
    bound = np.minimum(np.bincount(block["vertex"]), max_bound)
    return {"bound": bound}, {"bound": bound[block["vertex"]]}, None


def _lower_block_bounds(block: Arrays, state: Arrays, heard: Arrays) -> SuperstepResult:
    """Lower bounds with insufficient support and report the range covered by the decreases.

    A hub's first port computes the bound for all its ports. Every other port relays that bound and
    sends the nth highest bound it receives to the first port, on the nth lane of their link.
    """
    vertex = block["vertex"].astype(np.intp)
    old_bounds = state["bound"]
    received = heard["bound"]
    relays = np.flatnonzero(block["lane"])
    relays = relays[block["port"][vertex[relays]] > 0]
    lacks_support = np.bincount(vertex, received >= old_bounds[vertex]) < old_bounds
    rank_mask = (lacks_support | (block["port"] > 0))[vertex]
    rank_mask[relays] = False

    keys = np.sort((vertex[rank_mask] << 32) - received[rank_mask])
    sorted_bounds = -keys & 0xFFFFFFFF
    receivers = (keys + sorted_bounds) >> 32
    counts = np.bincount(receivers, minlength=len(old_bounds))
    offsets = counts.cumsum() - counts
    support_mask = sorted_bounds > np.arange(len(keys)) - offsets[receivers]
    new_bounds = np.where(
        lacks_support,
        np.bincount(receivers[support_mask], minlength=len(old_bounds)),
        old_bounds,
    ).astype(np.int32)

    ports = vertex[relays]
    lanes = block["lane"][relays]
    new_bounds[ports] = received[relays]
    outgoing = new_bounds[vertex]
    decreased = new_bounds < old_bounds
    indices = np.where(
        lanes <= counts[ports], offsets[ports] + lanes - 1, len(sorted_bounds)
    )
    outgoing[relays] = np.append(sorted_bounds, 0)[indices]
    changed_range = (
        [int(new_bounds[decreased].min()), int(old_bounds[decreased].max())]
        if decreased.any()
        else []
    )
    return {"bound": new_bounds}, {"bound": outgoing}, changed_range


def _extract_block_bounds(block: Arrays, state: Arrays, _: Arrays) -> Arrays:
    is_first_port = block["port"] == 0
    return {"id": block["id"][is_first_port], "bound": state["bound"][is_first_port]}


def _converge_bounds(arcs: SavedFrame, pending: DataFrame | None = None) -> DataFrame:
    """Compute core numbers for the ``pending`` state (default: all vertices) and release ``arcs``.

    A decrease from ``was`` to ``now`` affects only bounds between those values. Vertices outside
    the range of all decreases have therefore converged and can be pruned along with their arcs.
    """
    with closing(PregelGraph(arcs.rows, arcs.metrics["arcs"])) as graph:
        state = _lower_bounds(
            graph, _init_bounds(graph) if pending is None else pending
        )
    if state.metrics["low"] is None:
        arcs.release()
        return state.rows.selectExpr(*_RESULT)
    pending = state.rows.where(_unsettled_predicate(state))
    arcs = arcs.succeeded_by(
        filter_arcs_by_vertices(arcs.rows, pending), arcs="count(1)"
    )
    remaining_cores = (
        _converge_by_chain_contraction
        if _only_trees_active(state)
        else _converge_bounds
    )(arcs, pending)
    return (
        state.rows.where(f"NOT {_unsettled_predicate(state)}")
        .selectExpr(*_RESULT)
        .union(remaining_cores)
    )


def _converge_by_chain_contraction(arcs: SavedFrame, pending: DataFrame) -> DataFrame:
    """Compute core numbers after contracting each chain to one representative vertex.

    In a chain where every vertex has two supporting neighbours, all bounds decrease together.
    """
    chain_vertices = pending.where("get(support, 1) = 2").selectExpr("id AS src")
    chain_members = find_undirected_chains(
        skew_safe_join(arcs.rows, chain_vertices, "src", "left_semi")
    ).where("run != id")
    arcs = arcs.succeeded_by(
        relabel_arcs(arcs.rows, chain_members).where("src != dst"), arcs="count(1)"
    )
    contracted_cores = stage(
        _converge_bounds(arcs, pending.join(chain_members, "id", "left_anti"))
    )
    representative_cores = contracted_cores.selectExpr("id AS run", "core AS now")
    member_cores = skew_safe_join(
        pending.drop("now").join(chain_members, "id"), representative_cores, "run"
    )
    return contracted_cores.union(member_cores.selectExpr(*_RESULT))


def _init_bounds(graph: PregelGraph) -> DataFrame:
    degrees = graph.out_totals(degree="count(1)")
    max_bound = _max_core_bound(degrees)
    return _build_initial_state(degrees, f"least(degree, {max_bound})", max_bound)


def _build_initial_state(degrees: DataFrame, bound: str, max_bound: int) -> DataFrame:
    """Build the initial state, in which every vertex has yet to send its bound to its neighbours."""
    support_expr = f"array_repeat(degree, int({bound})) AS support"
    return degrees.selectExpr(
        "id", support_expr, f"{max_bound + 1} AS was", f"int({bound}) AS now"
    )


def _lower_bounds(graph: PregelGraph, start: DataFrame) -> SavedFrame:
    """Lower bounds until they converge or it is cheaper to continue on a smaller graph."""
    range_metrics = {
        "low": "min(if(now < was, now, NULL))",
        "high": "max(if(now < was, was, NULL))",
    }
    state = graph.advance(start, **range_metrics)
    steps = 0
    while state.metrics["low"] is not None:
        if steps >= _STEPS_BEFORE_CONTRACTING and _only_trees_active(state):
            break
        unconverged_ratio = f"avg(int({_unsettled_predicate(state)}))"
        state = graph.amend(
            _count_lost_support(graph, state.rows),
            **range_metrics,
            share=unconverged_ratio,
        )
        steps = steps + 1
        if state.metrics["whole"] and state.metrics["share"] <= _OPEN_SHARE_TO_SHRINK:
            break
    return state


def _only_trees_active(state: SavedFrame) -> bool:
    return state.metrics["high"] <= 2


def _unsettled_predicate(state: SavedFrame) -> str:
    return f"(now < was OR now > {state.metrics['low']} AND now <= {state.metrics['high']})"


def _max_core_bound(degrees: DataFrame) -> int:
    """Return an upper bound on all core numbers, which keeps hubs' support arrays short.

    The bound holds because a k-core has more than k vertices of degree at least k.
    """
    # The number of distinct degrees is less than twice the square root of the number of pairs.
    histogram = degrees.groupBy("degree").count()
    cumulative_count = "sum(count) OVER (ORDER BY degree DESC)"
    bounds = histogram.selectExpr(f"least(degree, {cumulative_count} - 1) AS bound")
    return bounds.agg(F.max("bound")).first()[0] or 0


def _count_lost_support(graph: PregelGraph, state: DataFrame) -> DataFrame:
    """Update support counts and bounds after neighbours' bounds decrease.

    A neighbour whose bound drops from ``was`` to ``now`` stops supporting the positions in between.
    Only the endpoints of that range are counted, so even a hub gets at most one row per position.
    """
    decreased = graph.last_written.where("now < was")
    deltas = graph.send(decreased).selectExpr(
        "id",
        "inline(array(struct(now AS at, 1L AS change), struct(was AS at, -1L AS change)))",
    )
    # Pre-aggregating costs an extra shuffle, which is only worthwhile when the graph has hubs.
    if graph.has_hubs:
        deltas = deltas.groupBy("id", "at").agg(F.sum("change").alias("change"))
    net_deltas = (
        deltas.repartition("id")
        .groupBy("id", "at")
        .agg(F.sum("change").alias("change"))
    )
    state_aggs = {name: f"first({name}, true)" for name in ("support", "was", "now")}
    changes_expr = "collect_list(if(change != 0, struct(at, change), NULL))"
    combined = union_all(graph.addressed(state, decreased, net_deltas))
    aggregated = gather(combined, changes=changes_expr, lowest="min(at)", **state_aggs)
    is_affected = "coalesce(lowest < now, false)"
    support_expr = f"if({is_affected}, {_WEAKENED}, support) AS support"
    updated = aggregated.selectExpr(
        "id", support_expr, "now AS was", f"now < was OR {is_affected} AS changed"
    )
    return updated.selectExpr("id", "support", "was", "size(support) AS now", "changed")
