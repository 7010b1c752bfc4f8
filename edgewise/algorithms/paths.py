"""Multi-source path searches that iterate until convergence, with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.algorithms.hierarchy import find_roots
from edgewise.functions.times import from_micros, to_micros
from edgewise.plans.frames import union_all
from edgewise.plans.network import outer_join_by_id, gather, network_of
from edgewise.plans.skew import skew_safe_join

_MIN_TIME_SENTINEL = f"{-(2**63) + 1}L"

# Prune settled vertices once they have made up this fraction of the state for several supersteps.
# Together, those supersteps cost about as much as repartitioning the smaller graph.
_SETTLED_RATIO = 0.9
_MAX_WASTEFUL_STEPS = 8


def hop_distances(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``id``'s hop ``distance`` and the smallest ``origin`` at that distance.

    Each source must have a unique ``id`` and an ``origin`` label.
    """
    initial_state = sources.selectExpr("id", "0 AS value", "origin AS witness")
    return _search(arcs, initial_state, "value + 1", "witness").toDF(
        "id", "distance", "origin"
    )


def cheapest_routes(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and corresponding ``route`` for each reachable ``id``.

    Each arc's ``weight`` must be positive. ``previous`` is the smallest predecessor that achieves
    the minimum cost. Routes are reconstructed at the end, so the search sends only two numbers
    per arc.
    """
    initial_state = sources.selectExpr("id", "0L AS value", "nullif(id, id) AS witness")
    tree = _search(arcs, initial_state, "value + weight", "src").toDF(
        "id", "cost", "previous"
    )
    routes = find_roots(tree.selectExpr("id", "previous AS parent"), routes=True)
    return tree.join(routes.select("id", "route"), "id")


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival time at each reachable non-source ``id``.

    ``created_at`` must strictly increase along a path. The result contains ``reached_at`` and the
    smallest ``key`` among the edges arriving at that time.
    """
    timed_edges = edges.select("src", "dst", "key", to_micros("created_at").alias("at"))
    null_key = f"CAST(NULL AS {dict(timed_edges.dtypes)['key']})"
    initial_state = sources.selectExpr(
        "id", f"{_MIN_TIME_SENTINEL} AS value", f"{null_key} AS witness"
    )
    reached = _search(timed_edges.where("at IS NOT NULL"), initial_state, "at", "key")
    non_sources = reached.where(f"value > {_MIN_TIME_SENTINEL}")
    return non_sources.select("id", from_micros("value"), "witness").toDF(
        "id", "reached_at", "key"
    )


def _search(
    arcs: DataFrame, initial_state: DataFrame, value_sql: str, witness_sql: str
) -> DataFrame:
    """Return the minimum ``value`` per reached ``id``, breaking ties by smallest ``witness``.

    ``value_sql`` and ``witness_sql`` are evaluated over an arc and its source vertex. A candidate
    value is valid only if it exceeds the source's value. Only vertices whose value just decreased
    send candidates, so values at or below the frontier minimum are final. When nearly all vertices
    are settled, they and their arcs are pruned so later supersteps don't process the whole graph.
    """
    metrics = {"frontier": "min(if(lowered, value, NULL))"}
    best_candidate = f"min(struct({value_sql} AS value, {witness_sql} AS witness))"
    settled_dfs = []
    max_wasteful_steps = _MAX_WASTEFUL_STEPS
    pending = initial_state.selectExpr("*", "true AS lowered")
    while True:
        with network_of(arcs) as graph:
            state, wasteful_steps = graph.advance(pending, **metrics), 0
            while (
                state.metrics["frontier"] is not None
                and wasteful_steps < max_wasteful_steps
            ):
                settled_ratio = (
                    f"count_if(value <= {state.metrics['frontier']}) / count(1)"
                )
                messages = graph.send(state.rows.where("lowered")).where(
                    f"{value_sql} > value"
                )
                relaxed = _relax(state.rows, gather(messages, best=best_candidate))
                state = graph.advance(relaxed, **metrics, settled=settled_ratio)
                wasteful_steps += state.metrics["settled"] >= _SETTLED_RATIO
        if state.metrics["frontier"] is None:
            return union_all([*settled_dfs, state.rows]).drop("lowered")

        is_settled = f"value <= {state.metrics['frontier']}"
        settled_dfs.append(state.rows.where(f"{is_settled} AND NOT lowered"))
        pending = state.rows.where(f"NOT {is_settled} OR lowered")
        arcs = skew_safe_join(
            arcs,
            state.rows.where(is_settled).selectExpr("id AS dst"),
            "dst",
            "left_anti",
        )
        arcs = skew_safe_join(
            arcs, settled_dfs[-1].selectExpr("id AS src"), "src", "left_anti"
        )
        max_wasteful_steps *= 2


def _relax(state: DataFrame, messages: DataFrame) -> DataFrame:
    candidates = messages.selectExpr(
        "id", "best.value AS offer", "best.witness AS offered_by"
    )
    improves = "coalesce(offer < value, value IS NULL)"
    return outer_join_by_id(state.drop("lowered"), candidates).selectExpr(
        "id",
        "least(value, offer) AS value",
        f"if({improves} OR offer = value AND offered_by < witness, offered_by, witness) AS witness",
        f"{improves} AS lowered",
    )
