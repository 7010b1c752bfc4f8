"""Chainable Gremlin-style traversals.

Each step wraps the previous step's DataFrame, so a traversal is one lazy Spark plan. Steps have
bag semantics: an element that is reached twice appears twice, until ``dedup``. A first hop over
large edge tables eagerly measures its start vertices, so a small set is broadcast without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import starmap
from typing import TYPE_CHECKING, ClassVar, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, NullType

from edgewise.functions import elements, values
from edgewise.operators.path_patterns import PathPattern, find_path_endpoints
from edgewise.operators.percentiles import exact_percentiles
from edgewise.plans.broadcast import prepare_for_join
from edgewise.plans.frames import quoted, union_all
from edgewise.plans.network import VisitedSet
from edgewise.plans.ordering import skip_rows
from edgewise.plans.scratch import save
from edgewise.plans.skew import SALT, hub_join, skew_safe_join, force_shuffle_key
from edgewise.sources.mapping import EDGE_COLUMNS, VERTEX_COLUMNS, ElementSource

if TYPE_CHECKING:
    from edgewise.graph import PropertyGraph

# Label and key columns of a hop's origin (near) and destination (far), by traversal direction.
_NEAR = {"out": ("start_label", "src"), "in": ("end_label", "dst")}
_FAR = {"out": _NEAR["in"], "in": _NEAR["out"]}

# Within ``repeat``, a hash of the edges traversed so far is the salt for rows at the same vertex.
_TRAIL, _WAY = "_trail", ("key", "src", "dst")

_LISTING_TYPE = "array<struct<property:string,value_type:string,text_value:string,double_value:double>>"


@dataclass(frozen=True, repr=False, eq=False)
class Traversal:
    """Steps that apply to any stream of results."""

    graph: PropertyGraph
    _stream: DataFrame
    sources: tuple[ElementSource, ...]
    steps: tuple[str, ...]
    kept: tuple[str, ...] = ()
    hopped: bool = False
    # ``skip`` is deferred because the best way to apply the offset depends on the next step.
    _skipped: int = field(default=0, kw_only=True)

    def __repr__(self) -> str:
        return ".".join(("g", *self.steps))

    @cached_property
    def rows(self) -> DataFrame:
        """The results as a DataFrame."""
        return skip_rows(self._stream, self._skipped) if self._skipped else self._stream

    def where(self, condition: Column | str) -> Self:
        """Filter the results by a condition on their columns."""
        return self._then("where", self.rows.where(condition), condition)

    def order_by(self, *order: Column | str) -> Self:
        """Sort the results. If ``limit`` follows, only each partition's top N rows are merged."""
        return self._then("order_by", self.rows.orderBy(*order), *order)

    def skip(self, count: int) -> Self:
        """Skip ``count`` results. Unless ``limit`` is next, all are numbered and materialized."""
        if count < 0:
            raise ValueError(f"{count} results cannot be skipped")
        return replace(
            self._then("skip", self._stream, count), _skipped=self._skipped + count
        )

    def limit(self, count: int) -> Self:
        """Keep the first ``count`` results. Without ``order_by``, they may vary between actions."""
        remaining_df = (
            self._stream.offset(self._skipped) if self._skipped else self._stream
        )
        return self._then("limit", remaining_df.limit(count), count)

    def dedup(self) -> Self:
        """Deduplicate the results, taking the kept columns from an arbitrary duplicate."""
        columns = [
            name for name in self.rows.columns if name not in (*self.kept, "_direction")
        ]
        return self._then(
            "dedup", self.rows.dropDuplicates(self._identity() or columns)
        )

    def union(self, *others: Self) -> Self:
        """Union this traversal with others of the same type."""
        if any(type(other) is not type(self) for other in others):
            raise TypeError("only traversals of the same kind can be united")
        branches = (self, *others)
        return replace(
            self._then("union", union_all(branch.rows for branch in branches), *others),
            sources=tuple(
                dict.fromkeys(s for branch in branches for s in branch.sources)
            ),
            kept=tuple(
                dict.fromkeys(name for branch in branches for name in branch.kept)
            ),
        )

    def keep(self, **columns: Column | str) -> Self:
        """Add named columns that are carried through later steps."""
        mapping = self.graph.mapping
        reserved = {"value", *VERTEX_COLUMNS, *EDGE_COLUMNS, *self.rows.columns}
        reserved.update(
            name for source in mapping.sources for name in source.properties
        )
        if conflicts := reserved.intersection(columns):
            raise ValueError(f"these names are taken: {', '.join(sorted(conflicts))}")
        rows = self.rows.withColumns(
            {name: _to_column(value) for name, value in columns.items()}
        )
        return replace(self._then("keep", rows, *columns), kept=(*self.kept, *columns))

    def project(self, *names: str, **columns: Column | str) -> DataFrame:
        """Select the named columns followed by the computed ones, one row per result."""
        if len({*names, *columns}) < len(names) + len(columns):
            raise ValueError("a record cannot have two columns of the same name")
        computed = [_to_column(value).alias(name) for name, value in columns.items()]
        return self.rows.select(*map(quoted, names), *computed)

    def count(self) -> Traversal:
        """Count the results. Always produces one ``count`` row, even for empty input."""
        return self._records("count", self.rows.selectExpr("count(1) AS count"))

    def group(self, by: str, **aggregates: Column | str) -> DataFrame:
        """Group by a column, excluding null keys, and compute the named aggregates."""
        columns = [_to_column(value).alias(name) for name, value in aggregates.items()]
        return (
            self.rows.where(f"{quoted(by)} IS NOT NULL")
            .groupBy(quoted(by))
            .agg(*columns)
        )

    def first(self) -> Row | None:
        """Run the traversal and return its first result, or None if it is empty."""
        return self.rows.first()

    def __iter__(self) -> Iterator[Row]:
        """Run the traversal and fetch its results one partition at a time."""
        return iter(self.rows.toLocalIterator())

    def show(self, count: int = 20) -> None:
        self.rows.show(count)

    def explain(self) -> None:
        print(self)
        self.rows.explain("formatted")

    def _identity(self) -> list[str]:
        """Return the deduplication key columns, or an empty list to use all result columns."""
        return []

    def _records(self, step: str, rows: DataFrame) -> Traversal:
        return Traversal(self.graph, rows, (), self._steps(step))

    def _values(self, steps: tuple[str, ...], value: str) -> ValueTraversal:
        rows = self.rows.selectExpr(f"{value} AS value", *self.kept).where(
            "value IS NOT NULL"
        )
        return ValueTraversal(self.graph, rows, (), steps, self.kept)

    def _then(self, step: str, rows: DataFrame, *arguments: object) -> Self:
        return replace(self._with_rows(rows), steps=self._steps(step, *arguments))

    def _with_rows(self, rows: DataFrame) -> Self:
        return replace(self, _stream=rows, _skipped=0)

    def _steps(self, step: str, *arguments: object) -> tuple[str, ...]:
        return (*self.steps, f"{step}({', '.join(map(repr, arguments))})")


class ValueTraversal(Traversal):
    """A stream of plain values, in the column ``value``."""

    def group_count(self) -> Traversal:
        """Return each distinct ``value`` with its ``count``."""
        return self._records("group_count", self.rows.groupBy("value").count())

    def fold(self) -> DataFrame:
        """Collect the values into sorted arrays, grouped by the kept columns."""
        if not self.kept:
            raise ValueError(
                "keep a column to fold by: one list of everything would fill one task"
            )
        return self.rows.groupBy(*self.kept).agg(
            expr("sort_array(collect_list(value)) AS value")
        )

    def percentiles(self, *percentages: int | float) -> DataFrame:
        """Compute the ``exact_percentiles`` of the values, grouped by the kept columns."""
        return exact_percentiles(self.rows, self.kept, "value", percentages)

    def sum(self) -> DataFrame:
        return self.rows.selectExpr("sum(value) AS value")

    def min(self) -> DataFrame:
        return self.rows.selectExpr("min(value) AS value")

    def max(self) -> DataFrame:
        return self.rows.selectExpr("max(value) AS value")

    def mean(self) -> DataFrame:
        return self.rows.selectExpr("avg(value) AS value")


class PropertyTraversal(Traversal):
    """A stream of properties: the element's ``id``, the ``property`` and its ``value_type``.

    Floating-point values are in ``double_value``, all others in ``text_value``.
    """

    def has_key(self, *names: str) -> Self:
        """Keep the properties with any of the given names."""
        return self._then(
            "has_key", self.rows.where(col("property").isin(*names)), *names
        )

    def key(self) -> ValueTraversal:
        """Return each property's name."""
        return self._values(self._steps("key"), "property")

    def value(self) -> ValueTraversal:
        """Return each property's value as a string."""
        return self._values(
            self._steps("value"), "coalesce(text_value, string(double_value))"
        )


class ElementTraversal(Traversal):
    """Steps shared by vertex and edge traversals."""

    _label_column: ClassVar[str]

    def has_label(self, *labels: str) -> Self:
        """Keep the elements with any of the given labels. An unknown label matches nothing."""
        condition = col(self._label_column).isin(*labels)
        if "_labels" in self.rows.columns:
            condition |= arrays_overlap("_labels", lit(list(labels)))
        rows = self.rows.where(condition)
        sources = tuple(s for s in self.sources if s.label in labels or s.label_column)
        return replace(self._then("has_label", rows, *labels), sources=sources)

    def has(self, name: str, value: object) -> Self:
        """Keep the elements whose property equals the value or, for an array, contains it.

        Missing or unknown properties and values of an incompatible type never match.
        """
        if value is None:
            raise ValueError("no property equals None; use has_not to find absent ones")
        return replace(
            self.has_any(name, [value]), steps=self._steps("has", name, value)
        )

    def has_any(self, name: str, candidates: Sequence[object]) -> Self:
        """Like ``has``, but match any of several values."""
        condition = values.matches_any(
            col(quoted(name)), self._property_type(name), candidates
        )
        return self._then("has_any", self.rows.where(condition), name, candidates)

    def having(self, name: str, keys_df: DataFrame) -> Self:
        """Semi-join the elements with a DataFrame on the single-valued property ``name``."""
        rows = skew_safe_join(
            self.rows, keys_df.select(quoted(name)).distinct(), name, "left_semi"
        )
        return self._then("having", rows.select(*map(quoted, self.rows.columns)), name)

    def compare(self, name: str, operator: str, value: object) -> Self:
        """Like ``has``, but with one of the operators =, <, <=, >, >= or 'contains'."""
        condition = values.matches_comparison(
            col(quoted(name)), self._property_type(name), operator, value
        )
        return self._then("compare", self.rows.where(condition), name, operator, value)

    def has_key(self, name: str) -> Self:
        """Keep the elements that have the property."""
        return self._then("has_key", self.rows.where(self._is_present(name)), name)

    def has_not(self, name: str) -> Self:
        """Keep the elements that lack the property."""
        return self._then(
            "has_not", self.rows.where(f"NOT ({self._is_present(name)})"), name
        )

    def id(self) -> ValueTraversal:
        """Return each element's id."""
        return self._values(self._steps("id"), "id")

    def label(self) -> ValueTraversal:
        """Return each edge's type, or one result per label of each vertex."""
        if "_labels" in self.rows.columns:
            return self._values(
                self._steps("label"), "explode(coalesce(_labels, array(label)))"
            )
        return self._values(self._steps("label"), self._label_column)

    def values(self, name: str) -> ValueTraversal:
        """Return a property's non-null values, exploding arrays. A missing property yields none."""
        data_type = self._property_types().get(name)
        value = "CAST(NULL AS string)" if data_type is None else quoted(name)
        if isinstance(data_type, ArrayType):
            value = f"explode({value})"
        return self._values(self._steps("values", name), value)

    def group_count(self, by: str = "label") -> Traversal:
        """Return the ``count`` of each distinct label or property ``value``."""
        return (self.label() if by == "label" else self.values(by)).group_count()

    def properties(self, *names: str) -> PropertyTraversal:
        """Unpivot the named properties (default: all) to a row per element, property and value."""
        types = {
            n: t for n, t in self._property_types().items() if not names or n in names
        }
        entries = concat(
            array().cast(_LISTING_TYPE), *starmap(_to_property_entries, types.items())
        )
        exploded_df = self.rows.select(*self.kept, "id", inline(entries))
        rows = exploded_df.where("text_value IS NOT NULL OR double_value IS NOT NULL")
        return PropertyTraversal(
            self.graph, rows, (), self._steps("properties", *names), self.kept
        )

    def value_map(self, *names: str) -> DataFrame:
        """Select each element's id and the named properties (default: all) as columns."""
        return self.project("id", *(names or self._property_types()))

    def _identity(self) -> list[str]:
        return ["id"] if all(source.key for source in self.sources) else []

    def _plain_properties(self, names: tuple[str, ...]) -> Column:
        types = self._property_types()
        return elements.properties_struct(
            {n: types[n] for n in names or types}, self.rows.columns
        )

    def _property_types(self) -> dict[str, DataType]:
        return self.graph.property_types(self.sources)

    def _property_type(self, name: str) -> DataType:
        return self._property_types().get(name, NullType())

    def _is_present(self, name: str) -> str:
        return (
            f"{quoted(name)} IS NOT NULL" if name in self._property_types() else "false"
        )


class VertexTraversal(ElementTraversal):
    """A stream of vertices."""

    _label_column = "label"

    def elements(self, *names: str) -> DataFrame:
        """Return each vertex's ``id``, ``labels`` and a struct of named or all ``properties``."""
        node = elements.node(self._plain_properties(names), self.rows.columns)
        return self.rows.select(node.alias("node")).select("node.*")

    def out_e(self, *types: str) -> EdgeTraversal:
        """Return the outgoing edges of the given types (default: all)."""
        return self._incident("out_e", ["out"], types)

    def in_e(self, *types: str) -> EdgeTraversal:
        """Return the incoming edges of the given types (default: all)."""
        return self._incident("in_e", ["in"], types)

    def both_e(self, *types: str) -> EdgeTraversal:
        """Return incident edges with their ``_direction``. Self-loops appear once per direction."""
        return self._incident("both_e", ["out", "in"], types)

    def out(self, *types: str) -> VertexTraversal:
        """Return the destination vertex of each outgoing edge, if that vertex exists."""
        return replace(self.out_e(*types).in_v(), steps=self._steps("out", *types))

    def in_(self, *types: str) -> VertexTraversal:
        """Return the source vertex of each incoming edge, if that vertex exists."""
        return replace(self.in_e(*types).out_v(), steps=self._steps("in_", *types))

    def both(self, *types: str) -> VertexTraversal:
        """Return the combined results of ``out`` and ``in_``."""
        return replace(self.both_e(*types).other_v(), steps=self._steps("both", *types))

    def repeat(
        self,
        step: Callable[[VertexTraversal], VertexTraversal],
        times: int | None = None,
        emit: bool = False,
    ) -> VertexTraversal:
        """Apply a step for ``times`` iterations. With ``emit``, return every iteration's results.

        Without ``times``, iterate to a fixed point and return each reached vertex once per
        combination of kept values. This also terminates on cyclic graphs. Prefer ``along`` when it
        can express the path: it is faster because it shuffles the edges only once.

        High-degree vertices cause fan-out and skew, so each hop first counts the rows per vertex
        and spreads hot keys across tasks.
        """
        if times is not None and times < 1:
            raise ValueError("a step must be repeated at least once")
        if times is None:
            result = self._closure(step)._with_trail()
        else:
            iterations = [step(self._with_trail())]
            while len(iterations) < times:
                iterations.append(step(iterations[-1]))
            result = iterations[0].union(*iterations[1:]) if emit else iterations[-1]
        result = result if _TRAIL in self.kept else result._without(_TRAIL)
        return replace(result, steps=self._steps("repeat", times, emit))

    def along(
        self, path: PathPattern, hops: str = "hops", route: str = ""
    ) -> VertexTraversal:
        """For each start vertex, return the distinct endpoints of paths matching the pattern.

        The shortest matching path's length is kept in the column named by ``hops``, and its vertex
        ids in the column named by ``route``, if given.
        """
        endpoints_df = self._path_ends(path, True, route)
        origins_df = self.rows.selectExpr(*self.kept, "struct(label, key) AS _origin")
        result = self._arrived(
            "along", hub_join(origins_df, endpoints_df, "_origin"), self.kept
        )
        return result._keeping_as(hops=hops, origin="", route=route)

    def nearest_along(self, path: PathPattern, route: str = "") -> VertexTraversal:
        """Like ``along``, but run a single multi-source search instead of one per start vertex.

        Each endpoint appears once, with its minimum ``hops`` and nearest ``origin`` as kept
        columns. Ties are broken by the smallest origin.
        """
        result = self._arrived("nearest_along", self._path_ends(path, False, route), ())
        return result._keeping_as(hops="hops", origin="origin", route=route)

    def _closure(
        self, step: Callable[[VertexTraversal], VertexTraversal]
    ) -> VertexTraversal:
        kept = self._without(_TRAIL).kept
        result = struct(*kept, col("label").alias("_label"), col("key").alias("_key"))
        frontier = self
        visited = VisitedSet(None, ["result"])
        while True:
            # Wrapping the result in a struct makes joins on it null-safe.
            reached_df = step(frontier._with_trail()).rows.select(
                result.alias("result")
            )
            saved = save(reached_df.distinct())
            new_df = visited.add(saved.rows)
            saved.release()
            if new_df is None:
                return self._arrived("repeat", visited.rows.select("result.*"), kept)
            frontier = self._arrived("repeat", new_df.select("result.*"), kept)

    def _with_trail(self) -> VertexTraversal:
        return (
            self
            if _TRAIL in self.kept
            else self.keep(**{_TRAIL: F.hash("key", *self.kept)})
        )

    def _path_ends(self, path: PathPattern, each: bool, route: str) -> DataFrame:
        labels = (source.label for source in self.sources)
        endpoints_df = find_path_endpoints(
            self.graph, self.rows, labels, path, each, bool(route)
        )
        return endpoints_df.toDF(*(f"_{name}" for name in endpoints_df.columns))

    def _keeping_as(self, **aliases: str) -> VertexTraversal:
        """Keep the path columns under the given aliases, dropping those with an empty alias."""
        columns = {name: f"_{column}" for column, name in aliases.items() if name}
        return self.keep(**columns)._without(*(f"_{column}" for column in aliases))

    def _arrived(
        self, step: str, ends: DataFrame, kept: tuple[str, ...]
    ) -> VertexTraversal:
        sources = tuple(self.graph.mapping.vertices)
        rows = _join_vertices(self.graph, ends, sources)
        return VertexTraversal(
            self.graph, rows, sources, self._steps(step), kept, hopped=True
        )

    def _without(self, *names: str) -> VertexTraversal:
        kept = tuple(name for name in self.kept if name not in names)
        return replace(self._with_rows(self.rows.drop(*names)), kept=kept)

    def _incident(
        self, step: str, directions: list[str], types: tuple[str, ...]
    ) -> EdgeTraversal:
        labels = {source.label for source in self.sources}
        edge_sources, edge_dfs = [], []
        for direction in directions:
            label, key = _NEAR[direction]
            for source in self.graph.edge_sources(*types):
                if (source.start if direction == "out" else source.end).label in labels:
                    edge_sources.append(source)
                    edge_dfs.append(
                        self.graph.frame(source).selectExpr(
                            "*",
                            f"'{direction}' _direction",
                            f"{label} _label",
                            f"{key} _key",
                        )
                    )
        edges_df = self.graph.union(
            edge_sources, (*EDGE_COLUMNS, "_direction", "_label", "_key"), edge_dfs
        )
        # Use the plain key directly after a scan, so filters on it are also pushed down to edges.
        key_expr = force_shuffle_key("key") if self.hopped else "key"
        vertices_df = self.rows.selectExpr(
            *self.kept, "label AS _label", f"{key_expr} AS _key"
        )
        join_keys = _get_join_keys(len(labels))
        if _TRAIL in self.kept and self.hopped:
            salted_dfs = vertices_df.withColumn(SALT, col(_TRAIL)), edges_df.withColumn(
                SALT, F.hash(*_WAY)
            )
            rows = hub_join(*salted_dfs, join_keys)
        else:
            rows = (
                vertices_df if self.hopped else prepare_for_join(vertices_df, edges_df)
            ).join(edges_df, join_keys)
        if _TRAIL in self.kept:
            rows = rows.withColumn(_TRAIL, F.hash(_TRAIL, *_WAY))
        rows = rows.drop("_label", "_key")
        sources = tuple(dict.fromkeys(edge_sources))
        return EdgeTraversal(
            self.graph, rows, sources, self._steps(step, *types), self.kept
        )


class EdgeTraversal(ElementTraversal):
    """A stream of edges. Stepping to an endpoint drops edges for which that vertex is missing."""

    _label_column = "type"

    def elements(self, *names: str) -> DataFrame:
        """Return each edge's ``id``, ``type``, endpoint ids and a struct of ``properties``."""
        relationship = elements.relationship(self._plain_properties(names))
        return self.rows.select(relationship.alias("edge")).select("edge.*")

    def out_v(self) -> VertexTraversal:
        """Return each edge's source vertex."""
        return self._ends(
            "out_v", *_NEAR["out"], {source.start.label for source in self.sources}
        )

    def in_v(self) -> VertexTraversal:
        """Return each edge's destination vertex."""
        return self._ends(
            "in_v", *_FAR["out"], {source.end.label for source in self.sources}
        )

    def both_v(self) -> VertexTraversal:
        """Return both endpoints of each edge."""
        bidirectional_df = self.rows.withColumn(
            "_direction", explode(lit(["out", "in"]))
        )
        return replace(
            self._with_rows(bidirectional_df).other_v(), steps=self._steps("both_v")
        )

    def other_v(self) -> VertexTraversal:
        """Return the endpoint opposite the vertex from which each edge was reached."""
        if "_direction" not in self.rows.columns:
            raise ValueError("other_v needs edges that were reached from a vertex")
        label, key = (
            f"if(_direction = 'out', {a}, {b})" for a, b in zip(_FAR["out"], _FAR["in"])
        )
        labels = {
            end.label for source in self.sources for end in (source.start, source.end)
        }
        return self._ends("other_v", label, key, labels)

    def _ends(
        self, step: str, label: str, key: str, labels: set[str]
    ) -> VertexTraversal:
        sources = tuple(s for s in self.graph.mapping.vertices if s.label in labels)
        endpoints_df = self.rows.selectExpr(
            *self.kept, f"{label} AS _label", f"{key} AS _key"
        )
        rows = _join_vertices(self.graph, endpoints_df, sources)
        return VertexTraversal(
            self.graph, rows, sources, self._steps(step), self.kept, hopped=True
        )


def _join_vertices(
    graph: PropertyGraph, rows: DataFrame, sources: Sequence[ElementSource]
) -> DataFrame:
    """Inner-join the rows to the vertices identified by their ``_label`` and ``_key``."""
    vertices_df = graph.union(sources, VERTEX_COLUMNS).selectExpr(
        "*", "label AS _label", "key AS _key"
    )
    return rows.join(vertices_df, _get_join_keys(len(sources))).drop("_label", "_key")


def _to_property_entries(name: str, data_type: DataType) -> Column:
    """Convert a property column to a ``_LISTING_TYPE`` array with one entry per value."""
    column = col(quoted(name))
    type_name = values.type_name(values.element_type(data_type))
    normalized = values.normalize_value(column, data_type)
    if isinstance(data_type, ArrayType):
        # arrays_zip supports codegen, whereas transform would fall back to interpreted evaluation.
        normalized, empty_array = coalesce(normalized, array()), array()
        metadata_cols = (
            array_repeat(lit(text), size(normalized)) for text in (name, type_name)
        )
        value_cols = (
            (empty_array, normalized)
            if type_name == "double"
            else (normalized, empty_array)
        )
        return arrays_zip(*metadata_cols, *value_cols).cast(_LISTING_TYPE)
    value_cols = (
        (lit(None), normalized) if type_name == "double" else (normalized, lit(None))
    )
    return array(struct(lit(name), lit(type_name), *value_cols)).cast(_LISTING_TYPE)


def _get_join_keys(label_count: int) -> list[str]:
    """Return the join keys. Keys can collide across labels, so only a single label is omitted."""
    return ["_key"] if label_count == 1 else ["_label", "_key"]


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
