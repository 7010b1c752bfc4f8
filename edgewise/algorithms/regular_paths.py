"""Regular path queries: find walks of any length that an automaton accepts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from edgewise.algorithms.hierarchy import find_roots
from edgewise.plans.network import VisitedSet, network_of


class Automaton(NamedTuple):
    """An NFA with start state 0, where ``moves[state][symbol]`` lists the next states."""

    moves: Sequence[Sequence[Sequence[int]]]
    accepting: Sequence[int]


def find_accepted_endpoints(
    arcs: DataFrame,
    sources: DataFrame,
    automaton: Automaton,
    per_source: bool = False,
    routes: bool = False,
) -> DataFrame:
    """Return each ``id`` that ends an accepted walk from a source, with its minimum ``hops``.

    Arcs must have an integer ``symbol``. ``origin`` is the smallest source with an accepted walk of
    that length. With ``per_source``, each source is searched and reported separately. With
    ``routes``, ``route`` lists the vertices of one such walk, chosen deterministically.

    The search is breadth-first over (vertex, state) pairs. Each pair is visited once, so it
    terminates on cyclic graphs. The product of graph and automaton is never materialized: arcs are
    partitioned once, and each superstep writes only newly visited pairs.
    """
    origin_keys = ["origin"] if per_source else []
    keys = ["id", "state", *origin_keys]
    predecessor = (
        "struct(origin, src AS id, state) AS previous" if routes else "0 AS previous"
    )
    min_aggs = [
        F.min(c).alias(c) for c in ("hops", "origin", "previous") if c not in keys
    ]
    transitions = (
        f"from_json('{json.dumps(automaton.moves)}', 'array<array<array<int>>>')"
    )
    step_cols = [
        "id",
        f"{transitions}[state][symbol] AS states",
        "hops + 1 AS hops",
        "origin",
        predecessor,
    ]
    start_cols = ["id", "array(state) AS states", "0 AS hops", "origin", predecessor]

    def deduplicate_visits(df: DataFrame) -> DataFrame:
        return df.withColumn("state", explode("states")).groupBy(*keys).agg(*min_aggs)

    with network_of(arcs) as graph:
        visited = VisitedSet(graph, keys)
        initial_state = sources.selectExpr(
            "id", "id AS src", "id AS origin", "0 AS state"
        )
        frontier = visited.add(
            deduplicate_visits(initial_state.selectExpr(*start_cols))
        )
        while frontier is not None:
            frontier = visited.add(
                deduplicate_visits(graph.send(frontier).selectExpr(*step_cols))
            )

    reached = _reconstruct_routes(visited.rows) if routes else visited.rows
    accepted = reached.where(col("state").isin(*automaton.accepting))
    walk = struct("hops", "origin", *(["route"] if routes else []))
    return (
        accepted.groupBy("id", *origin_keys)
        .agg(F.min(walk).alias("walk"))
        .select("id", "walk.*")
    )


def _reconstruct_routes(visited: DataFrame) -> DataFrame:
    """Reconstruct full routes after the search, which records only each pair's predecessor."""
    pairs = visited.withColumn("pair", struct("origin", "id", "state"))
    trees = find_roots(
        pairs.selectExpr("pair AS id", "if(hops > 0, previous, NULL) parent"), True
    )
    return pairs.join(trees.selectExpr("id AS pair", "route.id AS route"), "pair")
