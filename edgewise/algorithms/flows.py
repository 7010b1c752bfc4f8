"""Minimum cuts and edge-disjoint paths using push-relabel (Goldberg and Tarjan, 1988).

Flow is pushed in reverse, from the targets back to the sources. Once no more flow can reach a
source, the vertices that still have a residual path to one form the smallest source side of a
minimum cut. Remaining excess does not need to be returned: every unit that reached a source can be
traced along the arcs to a target.

The residual graph has one row per vertex ``id`` and neighbour ``far``, with the ``capacity`` in
that direction, the net ``flow`` pushed, and both heights. A vertex with too many rows for one task
is split into *ports*, linked by arcs whose capacity is too high to be in a minimum cut. Most
heights change in most supersteps, so rows are packed into ``GraphBlocks`` during the iteration.
"""

from __future__ import annotations

from contextlib import closing
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from edgewise.algorithms.hierarchy import find_roots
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
from edgewise.plans.network import gather
from edgewise.plans.ordering import RunningTotal, with_ordered_scans
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import hot_rows, skew_safe_join

# No other vertex reaches this height, so flow is never pushed back to a target.
_TARGET_HEIGHT = 2**31 - 1

# Remove cycles from a walk: when a vertex is revisited, truncate the path to its first visit.
_WITHOUT_DETOURS = """if(size(array_distinct(walk.src)) = size(walk), walk, aggregate(
    walk,
    slice(walk, 1, 0),
    (path, edge) -> if(
        array_contains(path.src, edge.dst),
        slice(path, 1, int(array_position(path.src, edge.dst)) - 1),
        path || array(edge)
    )
))"""


def minimum_cut(arcs: DataFrame, sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the arcs of minimum total ``capacity`` whose removal separates sources from targets.

    Capacities are positive integers and are summed across parallel arcs. Sources and targets are
    sets of ``id``s; a vertex in both is treated as a source. If there are several minimum cuts,
    the one with the fewest vertices on the source side is returned.
    """
    return (
        _compute_max_preflow(arcs, sources, targets)
        .where("cut")
        .select("src", "dst", "capacity")
    )


def disjoint_paths(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return a maximum set of edge-disjoint source-to-target paths, each with its cut edge.

    Edges must have a unique ``key``. The result has one row per edge of the ``minimum_cut``, with
    its ``key``, ``src`` and ``dst``, and a ``route`` listing the edge keys of the path through it.
    No path repeats a vertex. ``paths`` is the total path count, repeated in every row.
    """
    edges = stage(edges.select("key", "src", "dst"))
    flows = _compute_max_preflow(edges.withColumn("capacity", lit(1)), sources, targets)
    flows = save(flows.drop("capacity"), paths="coalesce(sum(if(cut, flow, 0)), 0)")
    edge_flows = stage(skew_safe_join(edges, flows.rows, ["src", "dst"]))
    used_edges = stage(
        with_ordered_scans(edge_flows, ["src", "dst"], ["key"], n=RunningTotal()).where(
            "n <= flow"
        )
    )

    # Out-degree >= in-degree over used edges, so pair the nth incoming with the nth outgoing edge.
    incoming = with_ordered_scans(used_edges, ["dst"], ["key"], turn=RunningTotal())
    outgoing = with_ordered_scans(used_edges, ["src"], ["key"], turn=RunningTotal())
    successors = outgoing.selectExpr("src AS dst", "turn", "key AS parent")
    linked_edges = incoming.join(successors, ["dst", "turn"], "left").withColumnRenamed(
        "key", "id"
    )
    walks = (
        used_edges.join(find_roots(linked_edges).withColumnRenamed("id", "key"), "key")
        .where("root IS NOT NULL")
        .groupBy("root")
        .agg(
            expr(
                "sort_array(collect_list(struct(depth, key, src, dst)), false) AS walk"
            ),
            expr("first(if(cut, struct(key, src, dst), NULL), true) AS crossing"),
        )
    )
    return walks.where("crossing IS NOT NULL").selectExpr(
        "crossing.*",
        f"{_WITHOUT_DETOURS}.key AS route",
        f"{flows.metrics['paths']}L AS paths",
    )


def _compute_max_preflow(
    arcs: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the arcs with positive ``flow``, flagging those in the minimum ``cut``.

    The flow out of the sources is maximised. A vertex's outflow may exceed its inflow.
    """
    roles = sources.selectExpr("id", "true AS source").union(
        targets.selectExpr("id", "false")
    )
    roles = stage(gather(roles, role="if(bool_or(source), 'source', 'target')"))
    merged_arcs = arcs.groupBy("src", "dst").agg(F.sum("capacity").alias("capacity"))
    for endpoint in ("src", "dst"):
        merged_arcs = skew_safe_join(
            merged_arcs, roles.toDF(endpoint, f"{endpoint}_role"), endpoint, "left"
        )
    arc_filter = (
        "src != dst AND NOT src_role <=> 'target' AND NOT dst_role <=> 'source'"
    )
    arcs = save(
        merged_arcs.where(arc_filter),
        ends="2 * count(1)",
        total="coalesce(sum(capacity), 0)",
    )

    residual = _build_residual_graph(arcs)
    flows, gap = (
        _pulse if is_integer_column(residual, "id") else _pulse_with_integer_ids
    )(residual)
    pushed_flows = flows.where("flow > 0").selectExpr(
        "far AS src",
        "id AS dst",
        "capacity",
        "flow",
        f"far_height < {gap} AND height > {gap} cut",
    )
    target_flows = flows.where(f"far_height = {_TARGET_HEIGHT}").selectExpr(
        "id", "far", "-flow", "-flow", f"height < {gap}"
    )
    direct_flows = arcs.rows.where("src_role = 'source' AND dst_role = 'target'")
    direct_flows = direct_flows.selectExpr("src", "dst", "capacity", "capacity", "true")
    return pushed_flows.union(target_flows).union(direct_flows)


def _build_residual_graph(arcs: SavedFrame) -> DataFrame:
    """Build the initial residual graph, with every arc into a target saturated.

    Sources and targets have no rows. Sources have height 0 and non-terminal vertices start at 1.
    """
    terminal_flags = (
        "src_role IS NOT NULL AS from_source",
        "dst_role IS NOT NULL AS to_target",
    )
    residual_arcs = arcs.rows.selectExpr("*", *terminal_flags).selectExpr(f"""stack(
            2,
            dst, dst_role, src, capacity, 0L, if(from_source, 0, 1),
            src, src_role, dst, 0L, if(to_target, -capacity, 0L), if(to_target, {_TARGET_HEIGHT}, 1)
        ) AS (id, role, far, capacity, flow, far_height)""")
    totals = (F.sum(name).alias(name) for name in ("capacity", "flow"))
    residual = stage(
        residual_arcs.where("role IS NULL")
        .groupBy("id", "far", "far_height")
        .agg(*totals)
    )
    port_count_sql = f"int(ceil(count(1) / {max(hot_rows(residual.sparkSession), 1)}))"
    hubs = broadcast_if_small(
        gather(residual, ports=port_count_sql).where("ports > 1")
    ).rows
    port_links = build_hub_port_links(hubs).selectExpr(
        "*",
        f"{arcs.metrics['total'] + 1}L AS capacity",
        "0L AS flow",
        "1 AS far_height",
    )
    return union_all([assign_ports(residual, hubs), port_links])


def _pulse(residual: DataFrame) -> tuple[DataFrame, int]:
    """Run supersteps until no more flow can reach a source; return nonzero flows and the gap.

    The gap is the lowest positive height with no vertex. No residual path can descend past it.
    """
    endpoints = residual.selectExpr(
        "* EXCEPT (far_port)",
        "if(far_height = 1, far_port, NULL) AS far_port",
        "0 AS lane",
        "hash(id, far) AS lot",
    )
    block_columns = "far", "far_port", "far_height", "capacity", "flow", "lot"
    with closing(GraphBlocks(endpoints, residual.count(), block_columns)) as blocks:
        messages = blocks.start(_init_flow_block)
        while True:
            next_messages = blocks.step(_push_relabel_block, messages)
            reports = next_messages.metrics["reports"]
            occupied_heights = {height for heights, _ in reports for height in heights}
            gap = next(height for height in count(1) if height not in occupied_heights)
            if all(min_active_height > gap for _, min_active_height in reports):
                break
            messages.release()
            messages = next_messages
        flows = blocks.read(
            _extract_nonzero_flows,
            messages,
            "id",
            "far",
            "capacity",
            "flow",
            "height",
            "far_height",
        )
    messages.release()
    next_messages.release()
    id_type = residual.schema["id"].dataType
    return (
        flows.withColumns(
            {endpoint: col(endpoint).cast(id_type) for endpoint in ("id", "far")}
        ),
        gap,
    )


def _pulse_with_integer_ids(residual: DataFrame) -> tuple[DataFrame, int]:
    """Map non-integer ids to integer surrogate keys, run ``_pulse``, and restore the ids."""
    ids = residual.selectExpr("explode(array(id, far)) AS name").distinct()
    id_mapping = stage(ids.withColumn("number", monotonically_increasing_id()))

    def remap_ids(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        for endpoint in ("id", "far"):
            df = skew_safe_join(
                df, id_mapping.withColumnRenamed(from_col, endpoint), endpoint
            )
            df = df.drop(endpoint).withColumnRenamed(to_col, endpoint)
        return df

    flows, gap = _pulse(stage(remap_ids(residual, "name", "number")))
    return remap_ids(flows, "number", "name"), gap


def _init_flow_block(block: Arrays) -> SuperstepResult:
    outgoing = {
        "pushed": np.zeros_like(block["flow"]),
        "height": np.ones_like(block["flow"]),
    }
    return (
        {"flow": block["flow"], "height": np.ones_like(block["port"])},
        outgoing,
        None,
    )


def _push_relabel_block(block: Arrays, state: Arrays, heard: Arrays) -> SuperstepResult:
    """Run one superstep: push each vertex's excess, lowest neighbour first, then relabel.

    All vertices are relabelled, not only those with excess, which keeps heights close to distances
    without global relabelling. Capping the increase at two prevents a vertex from ending up more
    than one above a neighbour that pushes to it concurrently. It also bounds the report, which
    holds the distinct heights and the minimum height at which a vertex had excess or was raised.
    """
    vertex = block["vertex"].astype(np.intp)
    height = state["height"].astype(np.int64)
    flow, far_height = _delivered(block, state, heard)
    residual_capacity = block["capacity"] - flow
    excess = np.zeros_like(height)
    np.subtract.at(excess, vertex, flow)

    eligible = np.flatnonzero(
        (residual_capacity > 0)
        & (far_height <= np.where(excess > 0, height + 1, -1)[vertex])
    )
    sort_keys = block["far_port"], block["far"], block["lot"], far_height, vertex
    eligible = eligible[np.lexsort([key[eligible] for key in sort_keys])]
    preceding_capacity = (
        residual_capacity[eligible].cumsum() - residual_capacity[eligible]
    )
    preceding_capacity -= preceding_capacity[
        np.searchsorted(vertex[eligible], vertex[eligible])
    ]
    pushed = np.zeros_like(flow)
    pushed[eligible] = np.clip(
        excess[vertex[eligible]] - preceding_capacity, 0, residual_capacity[eligible]
    )

    new_height = height + 2
    np.minimum.at(
        new_height,
        vertex,
        np.where(pushed < residual_capacity, far_height, _TARGET_HEIGHT) + 1,
    )
    active_heights = height[(excess > 0) | (new_height > height)]
    report = np.unique(height).tolist(), int(active_heights.min(initial=_TARGET_HEIGHT))
    outgoing = {"pushed": pushed, "height": new_height[vertex]}
    return {"flow": flow + pushed, "height": new_height}, outgoing, report


def _delivered(
    block: Arrays, state: Arrays, heard: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's flow and neighbour height after applying the last superstep's messages."""
    far_height = np.maximum(block["far_height"], heard["height"], dtype=np.int64)
    return state["flow"].astype(np.int64) - heard["pushed"], far_height


def _extract_nonzero_flows(block: Arrays, state: Arrays, heard: Arrays) -> Arrays:
    flow, far_height = _delivered(block, state, heard)
    columns = {
        "id": block["id"][block["vertex"]],
        "far": block["far"],
        "capacity": block["capacity"],
        "flow": flow,
        "height": state["height"][block["vertex"]],
        "far_height": far_height,
    }
    return {name: values[flow != 0] for name, values in columns.items()}
