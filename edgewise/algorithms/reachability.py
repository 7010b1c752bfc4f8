"""A 2-hop labelling index for reachability queries between any two vertices.

Each component of the condensed graph has two labels: ``outs``, a set of hubs it reaches, and
``ins``, a set of hubs that reach it. A path exists if and only if the source's outs intersect the
target's ins (Cohen et al., 2003). Components are ranked by degree, and a label includes a hub only
if no component between the two ranks higher. A supernode is therefore a single entry in its
neighbours' labels, and a chain of n components needs about log n entries per component.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, struct

from edgewise.algorithms.condensation import condense
from edgewise.plans.frames import union_all
from edgewise.plans.network import (
    SuperstepRunner,
    outer_join_by_id,
    gather,
    relabel_arcs,
)
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import SaltedKeys, skew_safe_join
from edgewise.sources.store import Store

_SIDES = {"outs": "outward", "ins": "NOT outward"}

# Approximate number of label entries and paths per arc endpoint in one iteration.
_ROWS_PER_END = 4
# Checkpoints inherit size estimates that every join inflates. Writing a table resets the estimate.
_PASSES_PER_TABLE = 3


class ReachabilityIndex(NamedTuple):
    """A condensation's ``members`` and ``cyclic`` components, with the components' ``labels``."""

    members: DataFrame
    cyclic: DataFrame
    labels: DataFrame

    @classmethod
    def build(cls, arcs: DataFrame) -> ReachabilityIndex:
        """Index arcs between 64-bit ids. Cycles, self-loops and parallel arcs are supported."""
        condensed = condense(arcs)
        return cls(
            condensed.members, condensed.cyclic, build_two_hop_labels(condensed.arcs)
        )

    @classmethod
    def read(cls, store: Store) -> ReachabilityIndex:
        """Load the latest index from the store."""
        return cls(*map(store.read, cls._fields))

    def write(self, store: Store) -> None:
        """Write the index to the store for reuse in later runs."""
        with store.commit() as transaction:
            for name, df in self._asdict().items():
                transaction.replace(name, df)

    def extended(self, arcs: DataFrame) -> ReachabilityIndex:
        """Return the index updated with new arcs, without requiring the original arcs.

        Arcs implied by an existing path are ignored. If any others remain, the labels replace the
        original arcs in the rebuild, since they connect the same components in at most two hops.
        """
        checked_arcs = self.answer(arcs.select("src", "dst").distinct(), "src", "dst")
        new_arcs = relabel_arcs(
            checked_arcs.where("NOT reaches").drop("reaches"), self.members
        )
        saved_arcs = save(new_arcs, arcs="count(1)")
        if not saved_arcs.metrics["arcs"]:
            return self
        out_arcs = self.labels.selectExpr("id AS src", "explode(outs) AS dst")
        in_arcs = self.labels.selectExpr("explode(ins) AS src", "id AS dst")
        rebuilt = self.build(union_all([saved_arcs.rows, out_arcs, in_arcs]))
        merged = rebuilt.members.toDF("id", "merged")
        members = skew_safe_join(
            self.members.toDF("member", "id"), merged, "id", "left"
        )
        members = rebuilt.members.union(
            members.selectExpr("member", "coalesce(merged, id)")
        )
        cyclic = rebuilt.cyclic.union(
            self.cyclic.join(merged, "id", "left_anti")
        ).distinct()
        return rebuilt._replace(members=stage(members), cyclic=stage(cyclic))

    def answer(
        self,
        pairs: DataFrame,
        one: Column | str,
        other: Column | str,
        forward: str = "reaches",
        backward: str | None = None,
    ) -> DataFrame:
        """Add a column named by ``forward``: whether ``one`` reaches ``other`` in one or more hops.

        ``backward`` optionally names a column for the reverse direction. All rows are preserved,
        and null or unknown ids yield false. Queries need only lookups, regardless of path length.
        """
        df = pairs.select(struct("*"), one, other).toDF("pair", "one", "other")
        components = outer_join_by_id(
            self.labels, self.cyclic.withColumn("cyclic", lit(True))
        )
        for end in ("one", "other"):
            df = skew_safe_join(df, self.members.toDF(end, "unit"), end, "left")
            df = df.withColumn(end, coalesce("unit", end)).drop("unit")
            label_cols = (
                f"array_append({name}, id) AS {end}_{name}" for name in ("outs", "ins")
            )
            lookup = components.selectExpr(
                f"id AS {end}", f"cyclic AS {end}_cyclic", *label_cols
            )
            df = skew_safe_join(df, lookup, end, "left")

        def is_reachable(src: str, dst: str) -> Column:
            has_path = (
                f"if(one = other, one_cyclic, arrays_overlap({src}_outs, {dst}_ins))"
            )
            return expr(f"coalesce({has_path}, false)")

        results = {
            forward: is_reachable("one", "other"),
            backward: is_reachable("other", "one"),
        }
        return df.select(
            "pair.*", *(col.alias(name) for name, col in results.items() if name)
        )


def build_two_hop_labels(arcs: DataFrame) -> DataFrame:
    """Build the ``outs`` and ``ins`` labels for each ``id`` in a DAG, excluding the id itself.

    Each iteration joins existing entries into longer paths and prunes those already covered by a
    hub (Jiang, Fu, Wong and Xu, 2014). The iteration count is logarithmic in the graph's depth.
    Labels keep their partitioning, and an entry is rechecked only if an endpoint's label grew.
    """
    spark = arcs.sparkSession
    endpoints = arcs.selectExpr("stack(2, src, true, dst, false) AS (id, leaving)")
    # Rank similar degrees randomly; otherwise a chain of increasing degrees produces long labels.
    rank = "int(log2(double(count_if(leaving) + 1) * (count_if(NOT leaving) + 1)))"
    ranks = save(
        gather(endpoints, rank=rank, ends="count(1)"), ends="coalesce(sum(ends), 0)"
    )
    runner = SuperstepRunner(spark, _ROWS_PER_END * ranks.metrics["ends"])
    empty_labels = (
        f"slice(array(id), 1, 0) AS {prefix}{side}"
        for prefix in ("", "new_")
        for side in _SIDES
    )
    labels = runner.advance(
        ranks.rows.repartition("id").selectExpr("id", "rank", *empty_labels)
    ).rows
    ranks.release()
    paths = arcs.selectExpr("src", "dst")
    hubs = SaltedKeys.of(endpoints, "id")
    for iteration in count(1):
        updated_count = "count_if(size(new_outs) + size(new_ins) > 0)"
        state = runner.advance(_filed(paths, labels, hubs), grown=updated_count)
        if not state.metrics["grown"]:
            return state.succeeded_by(state.rows.select("id", "outs", "ins")).rows
        if iteration % _PASSES_PER_TABLE == 0:
            table = save(state.rows)
            state = runner.advance(table.rows.repartition("id"))
            table.release()
        labels = state.rows
        label_hubs = SaltedKeys.of(
            labels.selectExpr("explode(outs || ins) AS hub"), "hub"
        )
        hubs = SaltedKeys(hubs.keys | label_hubs.keys)
        paths = _find_candidate_paths(labels, hubs)


def _join_labels(
    rows: DataFrame, labels: DataFrame, key: str, hubs: SaltedKeys
) -> DataFrame:
    """Join rows to labels without shuffling the labels, broadcasting those of ``hubs``."""
    if not hubs.keys:
        return rows.join(labels.hint("shuffle_hash"), key)
    is_hub = F.col(key).isin(*hubs.keys)
    non_hub_rows = rows.where(~is_hub).join(labels.hint("shuffle_hash"), key)
    return non_hub_rows.union(
        rows.where(is_hub).join(broadcast(labels.where(is_hub)), key)
    )


def _filed(paths: DataFrame, labels: DataFrame, hubs: SaltedKeys) -> DataFrame:
    """Add each path to its lower-ranked endpoint's label, pruning paths covered by a hub."""
    src_labels = labels.selectExpr("id AS src", "rank AS src_rank", "outs")
    dst_labels = labels.selectExpr("id AS dst", "rank AS dst_rank", "ins")
    joined = _join_labels(
        _join_labels(paths.distinct(), src_labels, "src", hubs), dst_labels, "dst", hubs
    )
    is_outward = (
        "if(src_rank = dst_rank, xxhash64(src) < xxhash64(dst), src_rank < dst_rank)"
    )
    changes = joined.selectExpr(
        f"{is_outward} AS outward",
        "if(outward, src, dst) AS id",
        "if(outward, dst, src) AS hub",
        "array_contains(if(outward, outs, ins), hub) AS known",
        "arrays_overlap(outs, ins) AS covered",
    )
    aggs, label_cols = {}, []
    for side, condition in _SIDES.items():
        aggs[f"added_{side}"] = (
            f"collect_list(if({condition} AND NOT covered, hub, NULL))"
        )
        aggs[f"dropped_{side}"] = (
            f"collect_list(if({condition} AND covered, hub, NULL))"
        )
        label_cols += [
            f"nvl(array_except({side}, dropped_{side}) || added_{side}, {side}) AS {side}",
            f"nvl(added_{side}, array()) AS new_{side}",
        ]
    deltas = gather(changes.where("known = covered").repartition("id"), **aggs)
    return labels.join(deltas.hint("shuffle_hash"), "id", "left").selectExpr(
        "id", "rank", *label_cols
    )


def _find_candidate_paths(labels: DataFrame, hubs: SaltedKeys) -> DataFrame:
    """Return existing paths that a new entry may cover, plus paths from newly joined entry pairs.

    Two entries are joined at a vertex that ranks below at least one of their other endpoints.
    """
    transit_paths = labels.selectExpr(
        "explode(ins) AS src", "new_ins", "outs", "new_outs"
    ).selectExpr(
        "src", "explode(if(array_contains(new_ins, src), outs, new_outs)) AS dst"
    )

    def extend_entries(side: str, opposite: str) -> DataFrame:
        entries = labels.selectExpr(
            "id AS owner", f"explode({side}) AS id", f"new_{side} recent"
        )
        entries = entries.selectExpr(
            "owner",
            "id",
            "array_contains(recent, id) AS new",
            "size(recent) > 0 AS grew",
        )
        needs_recheck = f"size(if(grew, {opposite}, new_{opposite})) > 0"
        targets = (
            f"if(new, {side}, new_{side}) || if({needs_recheck}, array(id), array())"
        )
        return _join_labels(entries, labels, "id", hubs).selectExpr(
            "owner", f"explode({targets})"
        )

    forward = extend_entries("outs", "ins")
    backward = extend_entries("ins", "outs")
    return union_all(
        [transit_paths, forward.toDF("src", "dst"), backward.toDF("dst", "src")]
    )
