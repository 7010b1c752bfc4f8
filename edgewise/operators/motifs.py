"""Declarative graph patterns, defined independently of any graph::

    cycle = Motif().edge("a", "PAID", "b").edge("b", "PAID", "c").edge("c", "PAID", "a")

A ``Pattern`` joins its hops in declaration order. A motif has no fixed join order, so it can be
matched one vertex at a time, or incrementally starting from any changed edge.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from edgewise.algorithms.multiway import Atom, multiway_join
from edgewise.graph import PropertyGraph
from edgewise.sources.mapping import EdgeSource, MappingError

# An edge source, and whether its edges are traversed in the forward direction.
_DirectedSource = tuple[EdgeSource, bool]


class MotifVertex(NamedTuple):
    """A vertex variable with an optional label constraint and a SQL predicate."""

    name: str
    label: str = ""
    where: str = "true"


class MotifEdge(NamedTuple):
    """An edge variable between two vertex variables, matching any of ``types`` (all if empty)."""

    name: str
    start: str
    end: str
    types: tuple[str, ...]
    where: str
    directed: bool


class CandidateEdges(NamedTuple):
    """The ``edge``, ``src`` and ``dst`` of every edge that matches a motif edge in isolation."""

    link: MotifEdge
    rows: DataFrame
    sources: tuple[EdgeSource, ...]

    def may_share_edges(self, other: CandidateEdges) -> bool:
        return any(
            a.id_prefix == b.id_prefix for a in self.sources for b in other.sources
        )


@dataclass(frozen=True)
class Motif:
    """A connected pattern of vertex and edge variables, each with predicates on its own element."""

    places: tuple[MotifVertex, ...] = ()
    links: tuple[MotifEdge, ...] = ()

    def vertex(self, name: str, label: str = "", where: str = "true") -> Motif:
        """Declare a vertex with a label or predicate. Must precede any edge that references it."""
        return replace(
            self, places=(*self.places, MotifVertex(self._unused(name), label, where))
        )

    def edge(
        self,
        start: str,
        types: str | list[str],
        end: str,
        name: str = "",
        where: str = "true",
        directed: bool = True,
    ) -> Motif:
        """Add an edge from ``start`` to ``end``, matching either direction unless ``directed``."""
        motif = self
        for vertex in (start, end):
            if vertex not in motif.vertex_names:
                motif = motif.vertex(vertex)
        name = motif._unused(name or f"edge{len(self.links)}")
        types = (types,) if isinstance(types, str) else tuple(types)
        return replace(
            motif,
            links=(*self.links, MotifEdge(name, start, end, types, where, directed)),
        )

    @property
    def vertex_names(self) -> list[str]:
        return [vertex.name for vertex in self.places]

    @property
    def edge_names(self) -> list[str]:
        return [edge.name for edge in self.links]

    def vertex_matches(self, graph: PropertyGraph, distinct: bool = False) -> DataFrame:
        """Return the vertex keys of every match, deduplicated across parallel edges.

        One edge may match several motif edges. With ``distinct``, no vertex binds to two variables.
        Uses ``multiway_join``, so a cyclic motif doesn't enumerate the open paths through a hub.
        """
        get_distinct_arcs = cache(lambda df: df.select("src", "dst").distinct())
        candidates = self.candidates(graph)
        matches = multiway_join(
            [Atom(get_distinct_arcs(c.rows), *c.link[1:3]) for c in candidates]
        )
        labels = self._labels(graph)
        for left, right in combinations(labels, 2):
            if distinct and labels[left] == labels[right]:
                matches = matches.where(col(left) != col(right))
        return matches.select(*self.vertex_names)

    def candidates(self, graph: PropertyGraph) -> list[CandidateEdges]:
        """For each motif edge, return the edges between existing vertices that meet all predicates.

        Edges are identified by key, or by id if any motif edge reads from multiple sources.
        """
        labels = self._labels(graph)
        vertices = {vertex.name: vertex for vertex in self.places}
        directed_sources = {
            edge: _find_directed_sources(graph, edge, labels) for edge in self.links
        }
        sources = {
            edge: tuple(dict.fromkeys(pair[0] for pair in directed_sources[edge]))
            for edge in self.links
        }
        id_col = (
            "key"
            if all(len(edge_sources) == 1 for edge_sources in sources.values())
            else "id"
        )
        df_cache, candidates = {}, []
        for edge in self.links:
            start, end = vertices[edge.start], vertices[edge.end]
            constraints = ((v.label or labels[v.name], v.where) for v in (start, end))
            endpoint_filters = dict(zip(("src", "dst"), constraints))
            cache_key = (
                edge.types,
                edge.where,
                edge.directed,
                *endpoint_filters.values(),
            )
            if cache_key not in df_cache:
                df_cache[cache_key] = _edges(
                    graph, directed_sources[edge], edge.where, id_col, endpoint_filters
                )
            candidates.append(CandidateEdges(edge, df_cache[cache_key], sources[edge]))
        return candidates

    def _labels(self, graph: PropertyGraph) -> dict[str, str]:
        """Resolve each vertex variable's source label, as declared or inferred from its edges."""
        if not self.links:
            raise ValueError("a motif needs an edge")
        connected = {self.links[0].start}
        labels = {v.name: graph.source(v.label).label for v in self.places if v.label}
        for edge in self.links * len(self.places):
            if not connected.isdisjoint(edge[1:3]):
                connected.update(edge[1:3])
            endpoint_labels = [
                _get_endpoint_labels(*pair)
                for pair in _find_directed_sources(graph, edge, labels)
            ]
            for name, candidate_labels in zip(
                edge[1:3], map(set, zip(*endpoint_labels))
            ):
                if len(candidate_labels) == 1:
                    labels[name] = candidate_labels.pop()
        for name in self.vertex_names:
            if name not in connected:
                raise ValueError(f"no edges connect {name} to {self.links[0].start}")
            if name not in labels:
                raise MappingError(f"{name} needs a label, as its edges allow several")
        return labels

    def _unused(self, name: str) -> str:
        if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
            raise ValueError(f"{name!r} cannot name a variable")
        if name.lower() in map(str.lower, self.vertex_names + self.edge_names):
            raise ValueError(f"{name} is declared twice")
        return name


def _get_endpoint_labels(source: EdgeSource, forward: bool) -> tuple[str, str]:
    labels = source.start.label, source.end.label
    return labels if forward else labels[::-1]


def _find_directed_sources(
    graph: PropertyGraph, edge: MotifEdge, labels: dict[str, str]
) -> list[_DirectedSource]:
    """Return the sources and directions compatible with a motif edge's known endpoint labels."""
    directed_sources = [
        (source, forward)
        for source in graph.edge_sources(*edge.types)
        for forward in ((True,) if edge.directed else (True, False))
        if all(
            labels.get(name, label) == label
            for name, label in zip(edge[1:3], _get_endpoint_labels(source, forward))
        )
    ]
    if not directed_sources:
        raise MappingError(
            f"no edge of {edge.types} can lead from {edge.start} to {edge.end}"
        )
    return directed_sources


def _edges(
    graph: PropertyGraph,
    directed_sources: list[_DirectedSource],
    where: str,
    id_col: str,
    endpoint_filters: dict[str, tuple[str, str]],
) -> DataFrame:
    dfs = []
    for source, forward in directed_sources:
        df = graph.distinct_frame(source)
        endpoints = ("src", "dst") if forward else ("dst", "src")
        if not forward and (source, True) in directed_sources:
            df = df.where("src != dst")
        dfs.append(df.withColumn("_walked", array(*endpoints)))
    sources = [source for source, _ in directed_sources]
    df = graph.union(sources, (), dfs).where(where)
    df = df.selectExpr(f"{id_col} AS edge", "_walked[0] AS src", "_walked[1] AS dst")
    for endpoint, (label, condition) in endpoint_filters.items():
        keys = graph.vertices(label).where(condition).selectExpr(f"key AS {endpoint}")
        df = df.join(keys, endpoint, "left_semi")
    return df.select("edge", "src", "dst")
