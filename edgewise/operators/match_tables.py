"""Incrementally maintain a motif's materialised matches by joining only what has changed.

A match is added or removed when one of its edges is. For each motif edge in turn, the changed edges
are joined to the remaining motif edges. Restricting earlier motif edges to unchanged edges produces
each match exactly once, at its first changed edge (Blakeley, Larson and Tompa, 1986).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from edgewise.graph import PropertyGraph
from edgewise.operators.motifs import CandidateEdges, Motif
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import grid_join
from edgewise.sources.mapping import MappingError
from edgewise.sources.store import StoreTransaction, Store

SIGN = "_sign"

# Compact the table once its amendments exceed this fraction of the stored matches.
_AMENDED_SHARE = 0.5


class MatchDelta:
    """The difference in a motif's matches between two versions of a graph.

    A match has one column per variable, holding its element's key. Its vertices must exist and may
    repeat, but its edges are distinct. Only changes relevant to the motif are detected: when a
    vertex stops qualifying, its edges count as removed, and unrelated updates are ignored.
    """

    def __init__(
        self, motif: Motif, before: PropertyGraph, after: PropertyGraph
    ) -> None:
        self.motif = motif
        self._links = motif.candidates(after)
        if not all(
            source.key for candidates in self._links for source in candidates.sources
        ):
            raise MappingError(
                "edges need keys to be followed from one version to the next"
            )
        diff_cache: dict[DataFrame, SavedFrame] = {}
        for old, new in zip(motif.candidates(before), self._links):
            if new.rows not in diff_cache:
                diff_cache[new.rows] = _diff_edges(old.rows, new.rows)
        self._edges = [diff_cache[candidates.rows] for candidates in self._links]

    def fingerprint(self, version: str) -> str:
        """Return a hash of the motif and its candidate edges in the ``old`` or ``new`` version."""
        checksums = [edges.metrics[version] for edges in self._edges]
        return sha256(repr((self.motif, checksums)).encode()).hexdigest()

    def old_matches(self) -> DataFrame:
        """Return all matches in the old version."""
        seed_edges = self._bound(0, f"{SIGN} <= 0").withColumn(SIGN, lit(-1))
        return self._grown(seed_edges, 0).drop(SIGN)

    @cached_property
    def changes(self) -> DataFrame:
        """The matches found in only one version, with a ``SIGN`` of 1 if added or -1 if removed."""
        changed = [
            i for i, edges in enumerate(self._edges) if edges.metrics["changed"]
        ] or [0]
        return stage(
            union_all(self._grown(self._bound(i, f"{SIGN} != 0"), i) for i in changed)
        )

    def _bound(self, index: int, condition: str) -> DataFrame:
        """Filter a motif edge's candidates and alias the columns to its variable names."""
        motif_edge = self._links[index].link
        df = self._edges[index].rows.where(condition)
        if motif_edge.start == motif_edge.end:
            df = df.where("src = dst")
        aliases = {
            motif_edge.name: "edge",
            motif_edge.start: "src",
            motif_edge.end: "dst",
            SIGN: SIGN,
        }
        return df.select(*(col(column).alias(name) for name, column in aliases.items()))

    def _grown(self, rows: DataFrame, first: int) -> DataFrame:
        """Extend the signed rows of motif edge ``first`` to full matches in their graph version.

        Partial matches are broadcast while they are small, so the graph is scanned but not shuffled.
        """
        joined = [first]
        pending = [i for i in range(len(self._links)) if i != first]
        while pending:
            index = max(pending, key=lambda i: len(_shared(self._links[i], rows)))
            pending.remove(index)
            current = self._links[index]
            join_keys = _shared(self._links[index], rows)
            edges = self._bound(index, f"{SIGN} = 0" if index < first else "true")
            edges = edges.withColumnRenamed(SIGN, "_own")
            partial_matches = broadcast_if_small(rows)
            join = DataFrame.join if partial_matches.small else grid_join
            rows = (
                join(edges, partial_matches.rows, join_keys)
                .where(f"_own IN (0, {SIGN})")
                .drop("_own")
            )
            for previous in (self._links[i] for i in joined):
                if current.may_share_edges(previous):
                    rows = rows.where(col(current.link.name) != col(previous.link.name))
            joined.append(index)
        return rows.select(*self.motif.edge_names, *self.motif.vertex_names, SIGN)


@dataclass(frozen=True)
class MatchTable:
    """A merge-on-read table of base ``matches`` and signed ``amendments`` since the last rewrite."""

    store: Store

    def write(self, delta: MatchDelta) -> None:
        """Overwrite the table with all matches of the delta's old version."""
        with self.store.commit() as txn:
            _rewrite_matches(txn, delta.old_matches())
            txn.notes["holds"] = delta.fingerprint("old")

    def accepts(self, delta: MatchDelta) -> bool:
        """Return whether the table is at the delta's old or new version."""
        return self.store.notes.get("holds") in map(delta.fingerprint, ("old", "new"))

    def update(self, delta: MatchDelta) -> None:
        """Update the table to the new version, writing only the added and removed matches.

        Does nothing if it is already up to date. Raises ``ValueError`` if it is at neither version.
        """
        if not self.accepts(delta):
            raise ValueError("the stored matches are of another motif or version")
        if self.store.notes["holds"] == delta.fingerprint("new"):
            return
        with self.store.commit() as txn:
            if txn.notes["amended"]:
                written = txn.merge("amendments", delta.changes, _net_amendments)
            else:
                written = txn.replace("amendments", delta.changes)
            txn.notes["amended"] += written.count()
            if txn.notes["amended"] > _AMENDED_SHARE * txn.notes["matches"]:
                _rewrite_matches(txn, MatchTable(txn).read())
            txn.notes["holds"] = delta.fingerprint("new")

    def read(self) -> DataFrame:
        """Return the matches as of the last update."""
        matches = self.store.read("matches")
        if not self.store.notes["amended"]:
            return matches
        amendments = self.store.read("amendments", _net_amendments)
        retained_df = matches.join(
            amendments.where(f"{SIGN} < 0"), matches.columns, "left_anti"
        )
        return retained_df.unionByName(amendments.where(f"{SIGN} > 0").drop(SIGN))


def _diff_edges(old: DataFrame, new: DataFrame) -> SavedFrame:
    """Return the edges of both versions with a ``SIGN``: -1 removed, 1 added, 0 unchanged."""
    combined_df = old.withColumn(SIGN, lit(-1)).union(new.withColumn(SIGN, lit(1)))
    signed_edges = combined_df.groupBy("edge", "src", "dst").agg(
        expr(f"int(sum({SIGN})) AS {SIGN}")
    )
    checksum_sql = "coalesce(bit_xor(if({}, xxhash64(edge, src, dst), 0)), 0)"
    return save(
        signed_edges,
        old=checksum_sql.format(f"{SIGN} <= 0"),
        new=checksum_sql.format(f"{SIGN} >= 0"),
        changed=f"count_if({SIGN} != 0)",
    )


def _shared(edges: CandidateEdges, rows: DataFrame) -> list[str]:
    return sorted({edges.link.start, edges.link.end}.intersection(rows.columns))


def _net_amendments(amendments: DataFrame) -> DataFrame:
    """Sum the signs per match, dropping matches whose additions and removals cancel out."""
    grouped = amendments.groupBy(*amendments.drop(SIGN).columns)
    return grouped.agg(expr(f"int(sum({SIGN})) AS {SIGN}")).where(f"{SIGN} != 0")


def _rewrite_matches(txn: StoreTransaction, matches: DataFrame) -> None:
    txn.notes.update(matches=txn.replace("matches", matches).count(), amended=0)
