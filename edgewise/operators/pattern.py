"""Cypher-style pattern matching, implemented as a chain of joins on vertex keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct
from pyspark.sql.types import ArrayType

from edgewise.functions import elements
from edgewise.operators.path_patterns import PathPattern, find_path_endpoints
from edgewise.plans.frames import union_all
from edgewise.plans.skew import SALT, hub_join, skew_safe_join, force_shuffle_key
from edgewise.sources.mapping import (
    EDGE_COLUMNS,
    EdgeSource,
    ElementSource,
    End,
    MappingError,
)

if TYPE_CHECKING:
    from edgewise.graph import PropertyGraph

Extension = Callable[["Pattern"], "Pattern"]
Types = str | Sequence[str]

# Maps each hop direction to its edge orientations: True is forward, False is backward.
_DIRECTIONS = {"out": [True], "in": [False], "both": [True, False]}


class _DirectedSource(NamedTuple):
    """An edge source paired with a traversal direction."""

    source: EdgeSource
    forward: bool

    @property
    def near(self) -> End:
        return self.source.start if self.forward else self.source.end

    @property
    def far(self) -> End:
        return self.source.end if self.forward else self.source.start

    @property
    def keys(self) -> tuple[str, str]:
        return ("src", "dst") if self.forward else ("dst", "src")


class _Hop(NamedTuple):
    """A hop from ``origin`` to ``target`` via ``edge``, using any directed source in ``ways``."""

    origin: str
    edge: str
    target: str
    ways: tuple[_DirectedSource, ...]

    @property
    def sources(self) -> list[EdgeSource]:
        return [directed.source for directed in self.ways]

    @property
    def keys(self) -> list[str]:
        """SQL expressions for the edge's origin-side and target-side join keys."""
        names = self.ways[0].keys if len(self.ways) == 1 else ("_near", "_far")
        return [f"{self.edge}.{name}" for name in names]


@dataclass(frozen=True, eq=False)
class Pattern:
    """The matches of a pattern, with one row per match and one struct column per variable.

    A pattern extends from the most recently bound vertex, or the one selected by ``at``. Every
    matched vertex exists, parallel edges produce separate matches, and no edge is reused within a
    match. Predicate pushdown and column pruning work through the structs::

        graph.match("p", "Person").out("ACTED_IN", "m").where("m.rating > 8").select("p.name")
    """

    graph: PropertyGraph
    rows: DataFrame
    labels: Mapping[str, str]
    current: str
    hops: tuple[_Hop, ...] = ()
    begins_branch: bool = False
    repeats: bool = True
    splits_hubs: bool = False

    @classmethod
    def starting_at(
        cls, graph: PropertyGraph, name: str, label: str, repeats: bool
    ) -> Pattern:
        df = _bind_vertex(graph, _validate_variable_name(name), label)
        labels = {name: graph.source(label).label}
        return cls(graph, df, labels, name, repeats=repeats)

    def at(self, name: str) -> Pattern:
        """Continue the pattern from a previously bound vertex."""
        if name not in self.labels:
            raise ValueError(f"no vertex is bound to {name}")
        return replace(self, current=name)

    def out(self, types: Types, to: str, edge: str = "", label: str = "") -> Pattern:
        """Follow an outgoing edge of the given types to the vertex ``to``, binding it as ``edge``.

        If ``to`` is already bound, the edge must end at that vertex. ``label`` is required only
        when the edge types lead to multiple labels.
        """
        return self._hop(types, "out", to, edge, label)

    def in_(self, types: Types, to: str, edge: str = "", label: str = "") -> Pattern:
        """Like ``out``, but follow an incoming edge."""
        return self._hop(types, "in", to, edge, label)

    def both(self, types: Types, to: str, edge: str = "", label: str = "") -> Pattern:
        """Like ``out``, but follow an edge in either direction. A self-loop matches once."""
        return self._hop(types, "both", to, edge, label)

    def along(self, path: PathPattern, to: str, label: str = "") -> Pattern:
        """Follow a variable-length path to the vertex ``to``, matching each endpoint only once.

        If ``to`` is already bound, the path must end there. Otherwise it must have ``label``, which
        defaults to the current vertex's label. The path's edges are not bound and may be reused.
        """
        current_label = self.labels[self.current]
        is_bound = _validate_variable_name(to) in self.labels
        target_label = (
            self.labels[to]
            if is_bound
            else self.graph.source(label or current_label).label
        )
        anchored = self._anchored().withColumn(SALT, self._salt())
        start_vertices = anchored.selectExpr(
            f"'{current_label}' AS label", "_anchor AS key"
        )
        endpoints = find_path_endpoints(
            self.graph, start_vertices, [current_label], path, each=True
        )
        endpoints = endpoints.where(col("label") == target_label).selectExpr(
            "origin.key _anchor", "key _end"
        )
        if is_bound:
            df = anchored.withColumn("_end", col(f"{to}.key")).join(
                endpoints, endpoints.columns
            )
        else:
            target_df = _bind_vertex(self.graph, to, label or current_label)
            df = hub_join(anchored, endpoints, "_anchor").join(
                target_df, expr(f"_end = {to}.key")
            )
        df = df.drop("_anchor", "_end", SALT)
        labels = {**self.labels, to: target_label}
        return replace(self, rows=df, labels=labels, current=to)

    def where(self, condition: Column | str) -> Pattern:
        """Filter matches by a condition on their variables."""
        return replace(self, rows=self._matches().where(condition))

    def optional(self, extend: Extension) -> Pattern:
        """Left join an extension at the current vertex, giving nulls where it has no match.

        The extension must begin with a hop, and its conditions apply to the variables it binds.
        """
        branch = self._branch(extend)
        branch_df = branch.rows.withColumn("_anchor", col(f"{self.current}.key")).drop(
            self.current
        )
        df = self._anchored().join(branch_df, "_anchor", "left").drop("_anchor")
        return replace(self, rows=df, labels={**self.labels, **branch.labels})

    def exists(self, extend: Extension) -> Pattern:
        """Keep the matches that can be extended from the current vertex."""
        return self._filter_by(extend, "left_semi")

    def not_exists(self, extend: Extension) -> Pattern:
        """Keep the matches that cannot be extended from the current vertex."""
        return self._filter_by(extend, "left_anti")

    def select(self, *columns: Column | str) -> DataFrame:
        """Select columns or SQL expressions such as ``p.name AS actor``, one row per match."""
        return self.rows.select(
            *(expr(c) if isinstance(c, str) else c for c in columns)
        )

    def paths(self, whole: bool = False) -> DataFrame:
        """Return each match of a linear pattern as ``start_id``, ``hops`` and ``segments``.

        A segment's start and end are in traversal order; its relationship keeps the stored
        direction. With ``whole``, ids are replaced by full nodes and relationships with labels and
        properties, and ``start`` holds the start node, the only element of a zero-length path.
        """
        fields = {field.name: field.dataType.names for field in self.rows.schema}
        mapping = self.graph.mapping

        def build_properties(name: str, sources: Sequence[ElementSource]) -> Column:
            types = self.graph.property_types(sources)
            return elements.properties_struct(types, fields[name], f"{name}.")

        def build_vertex(name: str) -> Column:
            if not whole:
                return col(f"{name}.id")
            return elements.node(
                build_properties(name, mapping.vertices), fields[name], f"{name}."
            )

        def build_segment(origin: str, edge: str, target: str) -> Column:
            edge_properties = build_properties(edge, mapping.edges) if whole else None
            relationship = elements.relationship(edge_properties, f"{edge}.").alias(
                "relationship"
            )
            start_col = build_vertex(origin).alias("start")
            end_col = build_vertex(target).alias("end")
            return struct(start_col, relationship, end_col)

        start = next(iter(self.labels))
        segments = array(
            *(build_segment(hop.origin, hop.edge, hop.target) for hop in self.hops)
        )
        if not self.hops:
            # An empty array still needs an element type, so derive it from an all-null edge.
            null_edge = struct(
                *(lit(None).cast("string").alias(name) for name in EDGE_COLUMNS)
            )
            fields["_none"] = []
            template_df = self.rows.withColumn("_none", null_edge).select(
                build_segment(start, "_none", start)
            )
            segments = segments.cast(ArrayType(template_df.schema[0].dataType))
        return self.rows.select(
            build_vertex(start).alias("start" if whole else "start_id"),
            lit(len(self.hops)).alias("hops"),
            segments.alias("segments"),
        )

    def paths_along(
        self,
        types: Types,
        fewest: int,
        most: int,
        whole: bool = False,
        direction: str = "out",
    ) -> DataFrame:
        """Return ``paths`` for every extension by ``fewest`` to ``most`` edges of the given types.

        ``direction`` is out, in or both. To handle skew, each hop first counts the paths and edges
        per vertex, then distributes the rows of hub vertices across tasks.
        """
        if not 0 <= fewest <= most:
            raise ValueError(f"no path has {fewest} to {most} edges")
        if direction not in _DIRECTIONS:
            raise ValueError(f"a direction is one of {', '.join(_DIRECTIONS)}")
        patterns = [replace(self, splits_hubs=True)]
        for _ in range(most):
            last = patterns[-1]
            patterns.append(
                last._hop(types, direction, f"_vertex{len(last.hops)}", "", "")
            )
        return union_all(pattern.paths(whole) for pattern in patterns[fewest:])

    def _hop(
        self, types: Types, direction: str, to: str, edge: str, label: str
    ) -> Pattern:
        edge = (
            _validate_variable_name(edge)
            if edge
            else f"_edge{len(self.hops)}_{_validate_variable_name(to)}"
        )
        bound_edges = [hop.edge for hop in self.hops]
        if (
            edge in (_validate_variable_name(to), *self.labels, *bound_edges)
            or to in bound_edges
        ):
            raise ValueError("an edge needs a variable of its own")
        target_label = (
            self.graph.source(label).label if label else self.labels.get(to, "")
        )
        directed_sources = self._fitting_ways(
            types, _DIRECTIONS[direction], target_label
        )
        hop = _Hop(self.current, edge, to, directed_sources)
        target_label = hop.ways[0].far.label
        df = self._joined(hop, label or target_label)
        for prev_hop in self.hops:
            used_prefixes = {source.id_prefix for source in prev_hop.sources}
            if shared_sources := [
                source for source in hop.sources if source.id_prefix in used_prefixes
            ]:
                if not all(source.key for source in shared_sources):
                    raise MappingError(
                        f"{types} needs a key to be used twice in a pattern"
                    )
                id_field = (
                    "key"
                    if len({*used_prefixes, *(s.id_prefix for s in hop.sources)}) == 1
                    else "id"
                )
                df = df.where(
                    f"{edge}.{id_field} IS DISTINCT FROM {prev_hop.edge}.{id_field}"
                )
        labels = {**self.labels, to: target_label}
        hops = (*self.hops, hop)
        return replace(
            self, rows=df, labels=labels, current=to, hops=hops, begins_branch=False
        )

    def _fitting_ways(
        self, types: Types, directions: list[bool], label: str
    ) -> tuple[_DirectedSource, ...]:
        current_label = self.labels[self.current]
        sources = self.graph.edge_sources(
            *([types] if isinstance(types, str) else types)
        )
        candidates = (
            _DirectedSource(source, forward)
            for source in sources
            for forward in directions
        )
        matching = tuple(
            c
            for c in candidates
            if c.near.label == current_label and label in ("", c.far.label)
        )
        target_labels = {directed.far.label for directed in matching}
        if len(target_labels) != 1:
            raise MappingError(
                f"{types} leads from {current_label} to {len(target_labels)} labels, not to one"
            )
        return matching

    def _joined(self, hop: _Hop, label: str) -> DataFrame:
        """Join a hop to the matches, skipping the edge join for a foreign key in a vertex row."""
        (origin_key, target_key), to = hop.keys, hop.target
        current_key = (
            force_shuffle_key(f"{self.current}.key")
            if self.hops
            else f"{self.current}.key"
        )
        origin_cond = expr(f"{origin_key} = {current_key}")
        target_cond = expr(f"{target_key} = {to}.key")
        target_df = None if to in self.labels else _bind_vertex(self.graph, to, label)
        directed, *others = hop.ways
        origin = self.current
        origin_edge_col = (
            None
            if others
            else _embedded_column_name(
                self.graph, origin, directed.source, directed.near
            )
        )
        target_edge_col = (
            None
            if others
            else _embedded_column_name(self.graph, to, directed.source, directed.far)
        )
        if self.begins_branch:
            anchor = f"struct({origin_key} AS key) AS {self.current}"
            df = self._edges(hop).selectExpr("*", anchor)
        elif origin_edge_col in self.rows.columns:
            df = self.rows.withColumn(hop.edge, col(origin_edge_col))
        elif target_df is not None and target_edge_col in target_df.columns:
            return self.rows.join(
                target_df.withColumn(hop.edge, col(target_edge_col)), origin_cond
            )
        elif self.splits_hubs and self.hops:
            paths = self._anchored().withColumn(SALT, self._salt())
            salt = f"hash({target_key}, {hop.edge}.key) AS {SALT}"
            edges = self._edges(hop).selectExpr("*", f"{origin_key} AS _anchor", salt)
            df = hub_join(paths, edges, "_anchor").drop("_anchor")
        else:
            df = self.rows.join(self._edges(hop), origin_cond)
        return (
            df.where(target_cond)
            if target_df is None
            else df.join(target_df, target_cond)
        )

    def _edges(self, hop: _Hop) -> DataFrame:
        """Return the hop's candidate edges as a struct column named after its edge variable."""
        read_edges = self.graph.frame if self.repeats else self.graph.distinct_frame
        if len(hop.ways) == 1:
            return read_edges(hop.sources[0]).selectExpr(f"struct(*) AS {hop.edge}")
        sources = list(dict.fromkeys(hop.sources))
        edge_dfs = []
        for source in sources:
            key_pairs = [
                directed.keys for directed in hop.ways if directed.source is source
            ]
            key_structs = ", ".join(
                f"struct({from_key} AS _near, {to_key} AS _far)"
                for from_key, to_key in key_pairs
            )
            directions_sql = (
                f"inline(slice(array({key_structs}), 1, if(src = dst, 1, 2)))"
            )
            edge_dfs.append(read_edges(source).selectExpr("*", directions_sql))
        return self.graph.union(sources, (), edge_dfs).selectExpr(
            f"struct(*) AS {hop.edge}"
        )

    def _branch(self, extend: Extension) -> Pattern:
        """Match an extension independently, starting at its first edge to avoid a vertex scan."""
        anchor = {self.current: self.labels[self.current]}
        branch = extend(replace(self, labels=anchor, hops=(), begins_branch=True))
        if (
            not branch.hops
            or branch.labels.keys() & self.labels.keys() != anchor.keys()
        ):
            raise ValueError(
                "an extension must follow an edge and bind only new variables"
            )
        return branch

    def _anchored(self) -> DataFrame:
        return self._matches().withColumn("_anchor", col(f"{self.current}.key"))

    def _salt(self) -> Column:
        """Compute a salt for each match by hashing only its vertex and edge keys."""
        return F.hash(
            *(
                f"{name}.key"
                for name in (*self.labels, *(hop.edge for hop in self.hops))
            )
        )

    def _matches(self) -> DataFrame:
        if self.begins_branch:
            raise ValueError("an extension must begin with a hop")
        return self.rows

    def _filter_by(self, extend: Extension, how: str) -> Pattern:
        anchor_keys = (
            self._branch(extend).select(f"{self.current}.key AS _anchor").distinct()
        )
        return replace(
            self,
            rows=skew_safe_join(self._anchored(), anchor_keys, "_anchor", how).drop(
                "_anchor"
            ),
        )


def _validate_variable_name(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} cannot name a variable")
    return name


def _struct_sql(graph: PropertyGraph, source: ElementSource, name: str) -> str:
    return f"struct({', '.join(graph.projection(source))}) AS {name}"


def _bind_vertex(graph: PropertyGraph, name: str, label: str) -> DataFrame:
    """Return a label's vertices as the column ``name``, plus any edges embedded in their rows."""
    vertex = graph.source(label)
    endpoint = End(vertex.label, vertex.key)
    columns = [_struct_sql(graph, vertex, name)]
    for edge in graph.mapping.edges:
        shares_rows = (edge.table, edge.where) == (
            vertex.table,
            vertex.where,
        ) and not vertex.distinct
        if shares_rows and endpoint in (edge.start, edge.end):
            columns.append(
                _struct_sql(
                    graph, edge, _embedded_column_name(graph, name, edge, endpoint)
                )
            )
    return graph.table_rows(vertex).selectExpr(*columns)


def _embedded_column_name(
    graph: PropertyGraph, vertex: str, edge: EdgeSource, end: End
) -> str | None:
    if edge not in graph.mapping.edges:
        return None
    side = "start" if end == edge.start else "end"
    return f"_{vertex}_{side}_of_{graph.mapping.edges.index(edge)}"
