"""Resolve parent-child hierarchies of arbitrary depth by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.plans.frames import union_all
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import hot_rows

# List ranking samples about one in this many nodes of a long list at each recursion level.
_MILESTONE_EVERY = 8


def find_roots(parents: DataFrame, routes: bool = False) -> DataFrame:
    """Return each ``id``'s ``root`` and ``depth``, both null if its parents lead into a cycle.

    ``parent`` is null for a root and otherwise another row's id. With ``routes``, ``route`` lists
    the ids from the root down. Every pass replaces a vertex's pointer with its ancestor's pointer,
    which doubles the distance covered, so a chain of length n takes log n passes.
    """
    return _jump_pointers_until(_init_pointers(parents, routes), "rooted").selectExpr(
        "id",
        "if(rooted, top, NULL) AS root",
        "if(rooted, depth, NULL) AS depth",
        *(["if(rooted, array_prepend(route, top), NULL) AS route"] if routes else []),
    )


def rank_lists(parents: DataFrame, size: int) -> DataFrame:
    """Find roots and depths, like ``find_roots``, for about ``size`` rows in long acyclic chains.

    Pointers are doubled only up to the next sampled node, and the sampled nodes are ranked
    recursively. The number of rows written is therefore O(n) rather than O(n log n).
    """
    return _ranked(_init_pointers(parents, False), size).selectExpr(
        "id", "top AS root", "depth"
    )


def _ranked(pointers: DataFrame, size: int) -> DataFrame:
    if size <= hot_rows(pointers.sparkSession):
        return _jump_pointers_until(pointers, "rooted")

    def is_sampled_sql(column: str) -> str:
        return f"pmod(xxhash64({size}L, {column}), {_MILESTONE_EVERY}) = 0"

    partial_ranks = _jump_pointers_until(
        pointers, f"(rooted OR {is_sampled_sql('top')})"
    )
    sample_ranks = stage(
        _ranked(partial_ranks.where(is_sampled_sql("id")), size // _MILESTONE_EVERY)
    )
    return partial_ranks.where("rooted").unionByName(
        _jump_pointers(partial_ranks.where("NOT rooted"), sample_ranks)
    )


def _init_pointers(parents: DataFrame, routes: bool) -> DataFrame:
    return parents.selectExpr(
        "id",
        "coalesce(parent, id) AS top",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS rooted",
        *(["if(parent IS NULL, array(), array(id)) AS route"] if routes else []),
    )


def _jump_pointers_until(pointers: DataFrame, done: str) -> DataFrame:
    """Advance each pointer towards its root until it satisfies the SQL predicate ``done``."""
    metrics = {"done": f"count_if({done})", "pending": f"count_if(NOT {done})"}
    current = save(pointers, **metrics)
    resolved: list[DataFrame] = []
    # Depths are contiguous, so if a pass resolves no rows, all pending rows lead into cycles.
    while current.metrics["done"] and current.metrics["pending"]:
        advanced = _jump_pointers(
            current.rows.where(f"NOT {done}"), union_all([*resolved, current.rows])
        )
        resolved.append(current.rows.where(done))
        current = save(advanced, **metrics)
    return union_all([*resolved, current.rows])


def _jump_pointers(pointers: DataFrame, ancestors: DataFrame) -> DataFrame:
    route_exprs = (
        ["concat(above.route, route) AS route"] if "route" in pointers.columns else []
    )
    joined = pointers.join(
        ancestors.selectExpr("id AS top", "struct(* EXCEPT (id)) above"), "top"
    )
    return joined.selectExpr(
        "id", "above.top", "depth + above.depth depth", "above.rooted", *route_exprs
    )
