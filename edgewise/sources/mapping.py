"""Mappings from tables and columns to a graph's vertices and edges."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from edgewise.plans.frames import literal, quoted

Properties = Mapping[str, str] | Sequence[str]

# Built-in vertex and edge columns. These names are reserved and cannot be used for properties.
VERTEX_COLUMNS = ("id", "label", "key")
EDGE_COLUMNS = (
    "id",
    "type",
    "key",
    "start_label",
    "src",
    "start_id",
    "end_label",
    "dst",
    "end_id",
)


class MappingError(ValueError):
    """Raised when a graph mapping is inconsistent or does not match its tables."""


class End(NamedTuple):
    """An edge endpoint: the vertex label and the column that holds the vertex key."""

    label: str
    column: str


@dataclass(eq=False)
class VertexSource:
    """A table whose rows are the vertices of one label.

    ``properties`` lists columns, or maps property names to columns. ``where`` is a SQL predicate
    that filters the rows. With ``distinct``, rows that share a key are deduplicated to one vertex.

    ``label_column`` names an array column with zero or more labels per vertex. If it is set,
    ``label`` only identifies the source and prefixes its ids.
    """

    kind: ClassVar[str] = "vertex"

    label: str
    table: str
    key: str
    properties: Properties = ()
    where: str | None = None
    distinct: bool = False
    label_column: str | None = None

    def __post_init__(self) -> None:
        self.properties = _validate_properties(
            self.label, self.properties, VERTEX_COLUMNS
        )

    @property
    def id_prefix(self) -> str:
        return f"{self.label}:"

    @property
    def columns(self) -> list[str]:
        return [*filter(None, (self.key, self.label_column)), *self.properties.values()]


@dataclass(eq=False)
class EdgeSource:
    """A table whose rows are edges of one type, named by ``label``.

    Rows with a null endpoint are ignored. Without ``key``, edges have no id. ``repeats``
    indicates at-least-once delivery: rows with the same key are exact duplicates.
    ``label_column`` names a column with each edge's type, as it does for vertex labels.
    """

    kind: ClassVar[str] = "edge"

    label: str
    table: str
    start: End
    end: End
    key: str | None = None
    properties: Properties = ()
    where: str | None = None
    repeats: bool = False
    label_column: str | None = None

    def __post_init__(self) -> None:
        self.start, self.end = End(*self.start), End(*self.end)
        self.properties = _validate_properties(
            self.label, self.properties, (*EDGE_COLUMNS, "label")
        )
        if self.repeats and not self.key:
            raise MappingError(
                f"{self.label} needs a key by which to tell repeated rows"
            )

    @property
    def id_prefix(self) -> str:
        return f"{self.label}:{self.start.label}:"

    @property
    def columns(self) -> list[str]:
        keys = filter(None, (self.key, self.label_column))
        return [*keys, self.start.column, self.end.column, *self.properties.values()]


ElementSource = VertexSource | EdgeSource


def filter_by_labels[S: ElementSource](
    sources: Sequence[S], labels: Sequence[str]
) -> list[S]:
    """Restrict sources to the rows matching any of ``labels``, or return all if it is empty."""
    selected = []
    for source in sources:
        if not labels or source.label in labels:
            selected.append(source)
        elif source.label_column:
            label_expr = quoted(source.label_column)
            label_literals = ", ".join(map(literal, labels))
            label_expr = (
                label_expr if source.kind == "vertex" else f"array({label_expr})"
            )
            predicate = f"({source.where or 'true'}) AND arrays_overlap({label_expr}, array({label_literals}))"
            selected.append(replace(source, where=predicate))
    return selected


@dataclass(frozen=True)
class GraphMapping:
    """The vertex and edge sources of a graph. All vertex keys are read as ``key_type``."""

    name: str
    vertices: Sequence[VertexSource]
    edges: Sequence[EdgeSource] = ()
    key_type: str = "bigint"

    def __post_init__(self) -> None:
        _validate_name(self.name, "graph name")
        for prefix, count in Counter(
            source.id_prefix for source in self.sources
        ).items():
            if count > 1:
                raise MappingError(f"{count} sources would share the ids {prefix}...")
        labels = {source.label for source in self.vertices}
        for source in self.edges:
            if source.label.lower() in map(str.lower, labels):
                raise MappingError(
                    f"{source.label} names both a vertex label and an edge type"
                )
            for endpoint in (source.start, source.end):
                if endpoint.label not in labels:
                    raise MappingError(
                        f"{source.label} ends at the undeclared label {endpoint.label}"
                    )

    @property
    def sources(self) -> list[ElementSource]:
        return [*self.vertices, *self.edges]


def _validate_name(name: str, kind: str) -> None:
    if not isinstance(name, str) or not re.fullmatch(r"\w+", name):
        raise MappingError(
            f"a {kind} must be letters, digits and underscores, not {name!r}"
        )


def _validate_properties(
    label: str, properties: Properties, reserved: Sequence[str]
) -> dict[str, str]:
    _validate_name(label, "label")
    if label.lower() in ("vertices", "edges"):
        raise MappingError(f"the label {label} is reserved")
    for name in properties:
        if not name or name.lower() in reserved or name.startswith("_"):
            raise MappingError(f"{label} uses the reserved property name {name!r}")
    return (
        dict(properties)
        if isinstance(properties, Mapping)
        else {p: p for p in properties}
    )
