"""A property graph backed by relational tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct
from pyspark.sql.types import DataType, IntegralType

from edgewise.operators.pattern import Pattern
from edgewise.operators.traversal import EdgeTraversal, VertexTraversal
from edgewise.plans.broadcast import is_auto_broadcast
from edgewise.plans.frames import estimate_size_bytes, quoted, union_all
from edgewise.plans.skew import (
    SALT,
    SaltedKeys,
    hot_rows,
    skew_safe_join,
    force_shuffle_key,
)
from edgewise.sources.mapping import (
    EDGE_COLUMNS,
    VERTEX_COLUMNS,
    EdgeSource,
    ElementSource,
    GraphMapping,
    MappingError,
    VertexSource,
    filter_by_labels,
)
from edgewise.sources.tables import Tables

Ids = Sequence[str] | DataFrame | None

# Skip skew detection for tables no larger than this many bytes times the hot-key row threshold.
_HUB_ROW_BYTES = 128


class PropertyGraph:
    """Vertices and edges as lazy projections of the tables in a graph mapping.

    A vertex has ``id`` (``Label:key``), ``label`` and ``key``. An edge has ``id``
    (``TYPE:StartLabel:key``), ``type``, ``key`` and the labels, keys (``src`` and ``dst``) and ids
    of its endpoints. Properties are additional typed columns, null where absent. Joins use the
    keys; string ids are only computed when a result selects them. A vertex whose labels come from
    a column also has ``_labels``, a sorted array of those labels.
    """

    def __init__(self, mapping: GraphMapping, tables: Tables) -> None:
        self.mapping = mapping
        self.tables = tables
        self.spark = tables.spark
        self._frames: dict[ElementSource, DataFrame] = {}
        self._hubs: dict[EdgeSource, SaltedKeys] = {}

    def V(self, ids: Ids = None, labels: Sequence[str] = ()) -> VertexTraversal:
        """Start a traversal at all vertices, or those in a list or a DataFrame's ``id`` column.

        ``labels`` works like ``has_label``, but avoids opening the tables of other labels.
        """
        sources = self.vertex_sources(*labels)
        df = self._with_ids(sources, VERTEX_COLUMNS, ids)
        return VertexTraversal(
            self, df, tuple(sources), _describe_initial_steps("V", ids, labels)
        )

    def E(self, ids: Ids = None, labels: Sequence[str] = ()) -> EdgeTraversal:
        """Start an edge traversal. Accepts the same arguments as ``V``."""
        sources = self.edge_sources(*labels)
        df = self._with_ids(sources, EDGE_COLUMNS, ids)
        return EdgeTraversal(
            self, df, tuple(sources), _describe_initial_steps("E", ids, labels)
        )

    def match(self, variable: str, label: str, repeats: bool = True) -> Pattern:
        """Start a pattern at the vertices with a label, binding them to ``variable``.

        If ``repeats`` is false, an edge with duplicate rows matches only once.
        """
        return Pattern.starting_at(self, variable, label, repeats)

    def find(self, requests: DataFrame, sources: Sequence[ElementSource]) -> DataFrame:
        """Join each request by ``id`` to the deduplicated elements of the given sources."""
        dfs = []
        for source in sources:
            elements = self.table_rows(source)
            if _repeats(source):
                # Deduplicate edges first to avoid fan-out when joining them to the requests.
                elements = self._listed(source, requests).dropDuplicates([source.key])
            keyed_requests = self._keyed(source, requests).drop("id")
            joined = skew_safe_join(
                keyed_requests.selectExpr(
                    "_key", "struct(* EXCEPT (_key)) AS _request"
                ),
                elements.selectExpr("*", f"{self._key(source)} AS _key"),
                "_key",
            )
            dfs.append(joined.selectExpr("_request.*", *self.projection(source)))
        return self.union(sources, requests.columns, dfs)

    def vertices(self, *labels: str) -> DataFrame:
        """Return the vertices with the given labels (all labels by default)."""
        return self.union(self.vertex_sources(*labels), VERTEX_COLUMNS)

    def edges(self, *types: str) -> DataFrame:
        """Return edges of the given types (all by default), keeping duplicate and dangling rows."""
        return self.union(self.edge_sources(*types), EDGE_COLUMNS)

    def attached(self, edges: DataFrame, source: EdgeSource) -> DataFrame:
        """Filter a source's edges to those whose ``src`` and ``dst`` vertices both exist."""
        valid_edges = edges
        for endpoint, column in ((source.start, "src"), (source.end, "dst")):
            keys = self.vertices(endpoint.label).selectExpr(f"key AS {column}")
            valid_edges = self.hubs(source).join(
                valid_edges, keys, column, "left_semi", by=["src", "dst"]
            )
        return valid_edges.select(*map(quoted, edges.columns))

    def with_dangling(
        self, edges: DataFrame, source: EdgeSource, hot_keys: SaltedKeys = SaltedKeys()
    ) -> DataFrame:
        """Add a ``_dangling`` flag, which is true for the rows that ``attached`` would drop.

        Edges on ``hot_keys`` are salted by their endpoints and ``key`` to reduce join skew.
        """
        flagged = edges
        for endpoint, column in ((source.start, "src"), (source.end, "dst")):
            keys = self.vertices(endpoint.label).selectExpr(
                f"key AS {column}", f"true AS _has_{column}"
            )
            flagged = hot_keys.join(
                flagged, keys, column, "left", by=["key", "src", "dst"]
            )
        dangling_expr = "_has_src IS NULL OR _has_dst IS NULL AS _dangling"
        return flagged.selectExpr(*map(quoted, edges.columns), dangling_expr)

    def without_copies(
        self, edges: DataFrame, source: EdgeSource, hot_keys: SaltedKeys
    ) -> DataFrame:
        """Deduplicate edges, returning their keys, properties and row count (``_rows``).

        Duplicates share the same ``src``, so the aggregation reuses the shuffle that
        ``with_dangling`` needs for that endpoint, unless Spark broadcasts the start vertices.
        """
        columns = dict.fromkeys(
            ["key", "src", "dst", *_edge_column_aliases(source).values()]
        )
        df = edges.select(*map(quoted, columns))
        if not is_auto_broadcast(self.vertices(source.start.label).select("key")):
            df = hot_keys.partition(df, "src", by=["key", "src", "dst"])
        return (
            df.groupBy(*map(quoted, df.columns))
            .agg(count("*").alias("_rows"))
            .drop(SALT)
        )

    def reprojected(
        self, edges: DataFrame, source: EdgeSource, *extra_columns: str
    ) -> DataFrame:
        """Rebuild full edge rows from their keys and properties, followed by ``extra_columns``.

        Computing the string ids here keeps them out of upstream shuffles.
        """
        aliases = _edge_column_aliases(source).items()
        columns = (f"{quoted(alias)} AS {quoted(column)}" for column, alias in aliases)
        return edges.selectExpr(*columns, *extra_columns).selectExpr(
            *self.projection(source), *extra_columns
        )

    def hubs(self, source: EdgeSource) -> SaltedKeys:
        """Return the hot endpoint keys of a source's full table, cached after the first call."""
        if source not in self._hubs:
            self._hubs[source] = self.hubs_in(
                self.table_rows(source, null_ends=True), source
            )
        return self._hubs[source]

    def hubs_in(self, df: DataFrame, source: EdgeSource) -> SaltedKeys:
        """Detect hot keys at either endpoint by sampling the given rows of a source's table."""
        if estimate_size_bytes(df) <= _HUB_ROW_BYTES * hot_rows(self.spark):
            return SaltedKeys()
        endpoint_columns = (
            col(quoted(endpoint.column)) for endpoint in (source.start, source.end)
        )
        keys = array(
            *(column.cast(self.mapping.key_type) for column in endpoint_columns)
        )
        return SaltedKeys.of(df.select(explode(keys).alias("key")), "key")

    def vertex_sources(self, *labels: str) -> list[VertexSource]:
        """Return the sources for the given vertex labels (all labels by default)."""
        return filter_by_labels(self.mapping.vertices, labels)

    def edge_sources(self, *types: str) -> list[EdgeSource]:
        """Return the sources for the given edge types (all by default). A type may have several."""
        return filter_by_labels(self.mapping.edges, types)

    def source(self, label: str) -> ElementSource:
        """Return the source of a vertex label or edge type, raising unless there is exactly one."""
        matches = [source for source in self.mapping.sources if source.label == label]
        matches = matches or self.vertex_sources(label)
        if len(matches) != 1:
            raise MappingError(
                f"{label} has {len(matches)} sources in {self.mapping.name}, not one"
            )
        return matches[0]

    def frame(self, source: ElementSource) -> DataFrame:
        """Return the elements of one source, with only that source's properties."""
        if source not in self._frames:
            self._frames[source] = self.table_rows(source).selectExpr(
                *self.projection(source)
            )
        return self._frames[source]

    def distinct_frame(self, source: ElementSource) -> DataFrame:
        """Return the elements of one source, deduplicated by key if it may contain duplicates."""
        if not _repeats(source):
            return self.frame(source)
        df = self.table_rows(source).dropDuplicates([source.key])
        return df.selectExpr(*self.projection(source))

    def table_rows(self, source: ElementSource, null_ends: bool = False) -> DataFrame:
        """Return the source table's rows that map to elements, with their original column names."""
        df = self.tables[source.table]
        if source.where:
            df = df.where(source.where)
        if source.kind == "edge":
            start = quoted(source.start.column)
            end = quoted(source.end.column)
            return (
                df
                if null_ends
                else df.where(f"{start} IS NOT NULL AND {end} IS NOT NULL")
            )
        return _deduplicate_by_key(df, source) if source.distinct else df

    def projection(self, source: ElementSource) -> list[str]:
        """Build the SQL expressions that project a source table row to a graph element."""
        key = self._key(source)
        label = f"'{source.label}'"
        if source.label_column and source.kind == "edge":
            label = quoted(source.label_column)
        columns = [
            f"concat('{source.id_prefix}', CAST({key} AS string)) AS id",
            f"{label} AS {'label' if source.kind == 'vertex' else 'type'}",
            f"{key} AS key",
        ]
        if source.label_column and source.kind == "vertex":
            labels_expr = (
                f"array_compact(coalesce({quoted(source.label_column)}, array()))"
            )
            columns.append(f"sort_array(array_distinct({labels_expr})) AS _labels")
        if source.kind == "edge":
            for endpoint, side, name in (
                (source.start, "start", "src"),
                (source.end, "end", "dst"),
            ):
                endpoint_key = (
                    f"CAST({quoted(endpoint.column)} AS {self.mapping.key_type})"
                )
                columns += [
                    f"'{endpoint.label}' AS {side}_label",
                    f"{endpoint_key} AS {name}",
                    f"concat('{endpoint.label}:', CAST({endpoint_key} AS string)) AS {side}_id",
                ]
        properties = source.properties.items()
        return columns + [
            f"{quoted(column)} AS {quoted(name)}" for name, column in properties
        ]

    def property_types(self, sources: Iterable[ElementSource]) -> dict[str, DataType]:
        """Return the data type of each property, raising if the sources have conflicting types."""
        types: dict[str, DataType] = {}
        for source in sources:
            schema = self.tables[source.table].schema
            for name, column in source.properties.items():
                actual_type = schema[column].dataType
                expected_type = types.setdefault(name, actual_type).simpleString()
                if expected_type != actual_type.simpleString():
                    raise MappingError(
                        f"the property {name} is {actual_type.simpleString()} in {source.label}"
                        f" but {expected_type} elsewhere"
                    )
        return types

    def check_source(self, source: ElementSource) -> None:
        """Raise unless the source's table can be opened and has the declared columns."""
        table_columns = self.tables[source.table].columns
        missing = [column for column in source.columns if column not in table_columns]
        if missing:
            raise MappingError(
                f"the table {source.table} has no column {', '.join(missing)}"
            )

    def checked(self) -> PropertyGraph:
        """Validate the full mapping against the table schemas and return this graph."""
        for source in self.mapping.sources:
            self.check_source(source)
        self.property_types(self.mapping.vertices)
        self.property_types(self.mapping.edges)
        return self

    def union(
        self,
        sources: Sequence[ElementSource],
        columns: Sequence[str],
        dfs: Sequence[DataFrame] | None = None,
    ) -> DataFrame:
        """Union the sources' DataFrames; with no sources, return an empty one with ``columns``."""
        if not sources:
            types = dict.fromkeys(("key", "src", "dst"), self.mapping.key_type)
            null_columns = [
                f"CAST(NULL AS {types.get(name, 'string')}) AS {name}"
                for name in columns
            ]
            return self.spark.range(0).selectExpr(*null_columns)
        self.property_types(sources)
        dfs = dfs or [self.frame(source) for source in sources]
        if len({self._key_type(source) for source in sources}) > 1:
            dfs = [df.withColumn("key", expr("string(key)")) for df in dfs]
        return union_all(dfs)

    def create_views(self) -> dict[str, str]:
        """Register temporary views ``<graph>_<name>`` and return a map of name to view name.

        There is one view per label and per edge type, plus combined ``vertices`` and ``edges``
        views. The prefix prevents a label from shadowing a table of the same name.
        """
        dfs = {"vertices": self.vertices(), "edges": self.edges()}
        dfs |= {source.label: self.frame(source) for source in self.mapping.vertices}
        dfs |= {source.label: self.edges(source.label) for source in self.mapping.edges}
        views = {name: f"{self.mapping.name}_{name}" for name in dfs}
        for name, df in dfs.items():
            df.createOrReplaceTempView(quoted(views[name]))
        return views

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query that references the graph's views by their unprefixed names.

        Named parameters (``:name``) are bound as values, never interpolated into the query. The
        query runs as a subquery, so DDL and DML statements fail with a syntax error.
        """
        views = self.create_views().items()
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {quoted(view)})" for name, view in views
        )
        body = query.strip().removesuffix(";")
        return self.spark.sql(f"WITH {ctes} (\n{body}\n)", args=dict(parameters or {}))

    def _key(self, source: ElementSource) -> str:
        return f"CAST({quoted(source.key) if source.key else 'NULL'} AS {self._key_type(source)})"

    def _keyed(self, source: ElementSource, df: DataFrame) -> DataFrame:
        """Parse ``_key`` from ``id``, keeping only rows in the source's canonical id format.

        Joining on this key avoids computing and shuffling string ids for the source table.
        """
        key_expr = f"substring(id, {len(source.id_prefix) + 1})"
        keyed_df = df.selectExpr(
            "*", f"try_cast({key_expr} AS {self._key_type(source)}) AS _key"
        )
        return keyed_df.where(f"id = concat('{source.id_prefix}', string(_key))")

    def _listed(self, source: ElementSource, ids: DataFrame) -> DataFrame:
        keys = self._keyed(source, ids.select("id")).select("_key").distinct()
        join_condition = expr(f"{self._key(source)} = {force_shuffle_key('_key')}")
        return self.table_rows(source).join(keys, join_condition, "left_semi")

    def _key_type(self, source: ElementSource) -> str:
        if source.kind == "vertex":
            return self.mapping.key_type
        if source.key is None:
            return "bigint"
        data_type = self.tables[source.table].schema[source.key].dataType
        return "bigint" if isinstance(data_type, IntegralType) else "string"

    def _with_ids(
        self, sources: Sequence[ElementSource], columns: Sequence[str], ids: Ids
    ) -> DataFrame:
        if ids is None:
            return self.union(sources, columns)
        if isinstance(ids, DataFrame):
            dfs = [
                self._listed(s, ids).selectExpr(*self.projection(s)) for s in sources
            ]
            return self.union(sources, columns, dfs)
        if isinstance(ids, str) or not ids:
            raise ValueError(
                "give a non-empty list of ids, or none at all to scan every element"
            )
        # Filter on the key column, since a filter on the computed id would not be pushed down.
        dfs = [
            self.frame(s).where(col("key").isin(self._keys_in(s, ids))) for s in sources
        ]
        return self.union(sources, columns, dfs)

    def _keys_in(
        self, source: ElementSource, ids: Sequence[str]
    ) -> list[int] | list[str]:
        prefix = source.id_prefix
        keys = [
            i.removeprefix(prefix)
            for i in ids
            if isinstance(i, str) and i.startswith(prefix)
        ]
        if self._key_type(source) == "string":
            return keys
        int_keys = [
            int(key) for key in keys if re.fullmatch("0|-?[1-9][0-9]{0,18}", key)
        ]
        return [key for key in int_keys if -(2**63) <= key < 2**63]


def _repeats(source: ElementSource) -> bool:
    return source.kind == "edge" and source.repeats


def _edge_column_aliases(source: EdgeSource) -> dict[str, str]:
    """Map each source table column that an edge uses to its alias in the edge schema."""
    aliases = {source.start.column: "src", source.end.column: "dst"}
    aliases |= {source.key: "key", source.label_column: "type"}
    aliases |= {column: name for name, column in source.properties.items()}
    return {column: aliases[column] for column in source.columns}


def _deduplicate_by_key(df: DataFrame, source: VertexSource) -> DataFrame:
    """Keep one row per non-null key, choosing the minimum row so the result is deterministic."""
    key, *value_columns = map(quoted, dict.fromkeys(source.columns))
    min_row = F.min(struct(key, *value_columns)).alias("_row")
    grouped = df.where(f"{key} IS NOT NULL").groupBy(key).agg(min_row)
    return grouped.selectExpr(
        f"{force_shuffle_key(key)} AS {key}",
        *(f"_row.{name}" for name in value_columns),
    )


def _describe_initial_steps(
    step_name: str, ids: Ids, labels: Sequence[str]
) -> tuple[str, ...]:
    scan = f"{step_name}()" if ids is None else f"{step_name}(ids)"
    return (scan, f"has_label({', '.join(map(repr, labels))})") if labels else (scan,)
