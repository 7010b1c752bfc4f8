"""A worst-case optimal join for dense and cyclic patterns (Ngo, Ré and Rudra, 2013).

Joining edge by edge enumerates every path through a hub, even though few of them close a cycle.
This join instead binds one variable at a time to the intersection of the adjacency lists that
constrain it, so a partial match never has more candidates than the shortest of those lists.

A short list is stored as an array and intersected with the others as soon as its owner is bound. A
long list is stored as one row per neighbour. It is probed for candidates from the other lists, and
is fully scanned only for matches that have no shorter list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sort_array,
)

from edgewise.algorithms.triangles import orient_by_degree
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import SaltedKeys, grid_join, hot_rows
from edgewise.session import get_parallelism

_LONGEST_ARRAY = 256


class Atom(NamedTuple):
    """A constraint that two variables are the ``src`` and ``dst`` of one of the distinct arcs."""

    arcs: DataFrame
    src: str
    dst: str


def multiway_join(
    atoms: Sequence[Atom], distinct: bool = False, longest: int = _LONGEST_ARRAY
) -> DataFrame:
    """Return all variable bindings that satisfy every atom, with one column per variable.

    The atoms must form a connected pattern. With ``distinct``, no two variables bind to the same
    vertex. Lists of up to ``longest`` neighbours are stored as arrays; this threshold does not
    affect the result.
    """
    names = _choose_binding_order(atoms)
    variables = [f"v{index}" for index in range(len(names))]
    get_adjacency_lists = cache(
        lambda arcs, forward: _build_adjacency_lists(arcs, forward, longest)
    )
    lookups: dict[tuple[_AdjacencyLists, str], _AdjacencyLookup] = {}
    lookups_by_target: dict[str, list[_AdjacencyLookup]] = {
        variable: [] for variable in variables
    }
    self_loops: dict[str, list[DataFrame]] = {variable: [] for variable in variables}
    for atom in atoms:
        src = names.index(atom.src)
        dst = names.index(atom.dst)
        owner = variables[min(src, dst)]
        target = variables[max(src, dst)]
        if owner == target:
            self_loops[owner].append(
                atom.arcs.where("src = dst").selectExpr(f"src AS {owner}")
            )
        else:
            lookup_key = get_adjacency_lists(atom.arcs, src < dst), owner
            lookups_by_target[target].append(
                lookups.setdefault(
                    lookup_key, _AdjacencyLookup(len(lookups), *lookup_key)
                )
            )

    matches, applied_lookups = None, []
    for index, variable in enumerate(variables):
        if index:
            matches = _extend_matches(
                matches, variable, list(dict.fromkeys(lookups_by_target[variable]))
            )
            if distinct:
                matches = matches.where(
                    f"{variable} NOT IN ({', '.join(variables[:index])})"
                )
        owned_lookups = [
            lookup for lookup in lookups.values() if lookup.owner == variable
        ]
        hubs = _get_lookup_hubs(lookups_by_target[variable])
        for constraint in (
            *self_loops[variable],
            *(lookup.heads() for lookup in owned_lookups),
        ):
            if matches is None:
                matches = constraint
            else:
                matches = hubs.join(
                    matches, constraint, variable, "inner", by=variables[:index]
                )
        pending_lookups = [
            lookups_by_target[unbound] for unbound in variables[index + 1 :]
        ]
        matches = _narrowed(
            matches,
            variables[: index + 1],
            pending_lookups,
            applied_lookups,
            owned_lookups,
        )
        applied_lookups += owned_lookups
    return matches.toDF(*names)


def find_cliques(
    pairs: DataFrame, size: int, longest: int = _LONGEST_ARRAY
) -> DataFrame:
    """Return the sorted ``members`` of every clique with ``size`` vertices.

    Members are bound in degree order, which finds each clique exactly once and keeps the
    adjacency lists of hubs short.
    """
    if size < 2:
        raise ValueError("a clique has at least two members")
    arcs = orient_by_degree(stage(pairs))
    names = [f"member{n}" for n in range(size)]
    cliques = multiway_join(
        [Atom(arcs, *endpoints) for endpoints in combinations(names, 2)],
        longest=longest,
    )
    return cliques.select(sort_array(array(*names)).alias("members"))


@dataclass(frozen=True, eq=False)
class _AdjacencyLists:
    """Adjacency lists, stored as arrays when short and as rows when long.

    ``heads`` has each ``src`` with its ``members`` if the list is short, or else its ``size``.
    ``long`` holds the arcs of the long lists, or None if there are none. ``popular`` holds the hot
    keys: vertices that appear in very many lists.
    """

    heads: DataFrame
    long: DataFrame | None
    popular: SaltedKeys


class _AdjacencyLookup(NamedTuple):
    """A lookup of the adjacency list of the vertex bound to the variable ``owner``."""

    number: int
    lists: _AdjacencyLists
    owner: str

    @property
    def size(self) -> str:
        return f"size{self.number}"

    def heads(self) -> DataFrame:
        return self.lists.heads.toDF(
            self.owner, _intersect_short_lists([self]), self.size
        )


def _intersect_short_lists(lookups: Sequence[_AdjacencyLookup]) -> str:
    """Return the name of the column holding the short lists' intersection (null if all are long)."""
    return "common" + "_".join(map(str, sorted({lookup.number for lookup in lookups})))


def _get_lookup_hubs(lookups: Sequence[_AdjacencyLookup]) -> SaltedKeys:
    """Return the hot keys on which the matches produced by these lookups are skewed."""
    hot_key_sets = [lookup.lists.popular for lookup in lookups]
    keys = frozenset(key for hubs in hot_key_sets for key in hubs.keys)
    return SaltedKeys(keys, max((hubs.parts for hubs in hot_key_sets), default=1))


def _choose_binding_order(atoms: Sequence[Atom]) -> list[str]:
    """Order variables greedily by most atoms shared with earlier ones, then by total atoms."""
    if not atoms:
        raise ValueError("a pattern needs an edge")
    unbound = list(
        dict.fromkeys(name for atom in atoms for name in (atom.src, atom.dst))
    )
    order: list[str] = []

    def score_connectivity(name: str) -> tuple[int, int]:
        incident = [
            {atom.src, atom.dst} for atom in atoms if name in (atom.src, atom.dst)
        ]
        return sum(not endpoints.isdisjoint(order) for endpoints in incident), len(
            incident
        )

    while unbound:
        best = max(unbound, key=score_connectivity)
        if order and not score_connectivity(best)[0]:
            raise ValueError(f"nothing connects {best} to {order[0]}")
        order.append(best)
        unbound.remove(best)
    return order


def _build_adjacency_lists(
    arcs: DataFrame, forward: bool, longest: int
) -> _AdjacencyLists:
    oriented = (
        arcs.select("src", "dst") if forward else arcs.selectExpr("dst src", "src dst")
    )
    saved = save(oriented, arcs="count(1)")
    arcs, is_large = saved.rows, saved.metrics["arcs"] > hot_rows(arcs.sparkSession)
    sizes = arcs.groupBy("src").agg(count("*").alias("size"))
    hubs = save(sizes.where(f"size > {longest}"), hubs="count(1)")
    # Intersections are expensive relative to data size, so repartition to preserve parallelism.
    short_list_arcs = arcs.join(hubs.rows, "src", "left_anti")
    short_list_arcs = short_list_arcs.repartition(
        get_parallelism(arcs.sparkSession), "src"
    )
    heads = union_all(
        [
            short_list_arcs.groupBy("src").agg(collect_list("dst").alias("members")),
            hubs.rows,
        ]
    )
    long_list_arcs = (
        stage(arcs.join(hubs.rows, "src", "left_semi"))
        if hubs.metrics["hubs"]
        else None
    )
    return _AdjacencyLists(
        stage(heads),
        long_list_arcs,
        SaltedKeys.of(arcs, "dst") if is_large else SaltedKeys(),
    )


def _narrowed(
    matches: DataFrame,
    bound: list[str],
    pending_lookups: list[list[_AdjacencyLookup]],
    earlier: list[_AdjacencyLookup],
    latest: list[_AdjacencyLookup],
) -> DataFrame:
    """Intersect the ``latest`` adjacency lists with the candidates of each unbound variable."""
    candidates, size_columns = {}, set()
    for lookups in pending_lookups:
        old, new = (
            [lookup for lookup in group if lookup in lookups]
            for group in (earlier, latest)
        )
        columns = [
            *([_intersect_short_lists(old)] if old else []),
            *(_intersect_short_lists([lookup]) for lookup in new),
        ]
        if columns:
            intersection = col(columns[0])
            for column in columns[1:]:
                intersection = coalesce(
                    array_intersect(intersection, column), intersection, column
                )
            candidates[_intersect_short_lists(old + new)] = intersection
            size_columns.update(lookup.size for lookup in old + new)
    pruned = matches.select(
        *bound, *sorted(size_columns), *(c.alias(n) for n, c in candidates.items())
    )
    # Skip the next variable: its candidates are about to be exploded, which drops empty arrays.
    for name in list(candidates)[1:]:
        pruned = pruned.where(f"{name} IS NULL OR size({name}) > 0")
    return pruned


def _extend_matches(
    matches: DataFrame, variable: str, lookups: list[_AdjacencyLookup]
) -> DataFrame:
    """Bind ``variable`` to each vertex in the intersection of the lists that constrain it."""
    long_lookups = [lookup for lookup in lookups if lookup.lists.long is not None]
    if long_lookups == lookups:
        matches = stage(matches)
    candidates = matches.withColumn(variable, explode(_intersect_short_lists(lookups)))
    if long_lookups == lookups:
        long_only_matches = matches.where(isnull(_intersect_short_lists(lookups)))
        candidates = candidates.unionByName(
            _extend_from_shortest_list(long_only_matches, variable, lookups)
        )
    for lookup in long_lookups if len(lookups) > 1 else ():
        members = lookup.lists.long.toDF(lookup.owner, variable).withColumn(
            "listed", lit(True)
        )
        probed = candidates.join(members, [lookup.owner, variable], "left")
        candidates = probed.where(f"listed OR {lookup.size} IS NULL").drop("listed")
    return candidates


def _extend_from_shortest_list(
    matches: DataFrame, variable: str, lookups: list[_AdjacencyLookup]
) -> DataFrame:
    choices = (
        f"struct({lookup.size} size, {lookup.number} list, {lookup.owner} src)"
        for lookup in lookups
    )
    with_shortest_list = matches.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(choices)}))))"
    )
    members = union_all(
        lookup.lists.long.withColumn("list", lit(lookup.number)) for lookup in lookups
    )
    extended = grid_join(with_shortest_list, members, ["list", "src"])
    return extended.select(*matches.columns, col("dst").alias(variable))
