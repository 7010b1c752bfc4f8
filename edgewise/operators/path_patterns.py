"""Variable-length path patterns, written as regular expressions over edge types and directions::

    leg = out("OWNS").repeat().then(out("PAID") | in_("SENT_TO"))
    graph.V().has_label("Flagged").along(leg.repeat())

Patterns use walk semantics: a path may visit a vertex or an edge more than once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame

from edgewise.algorithms.regular_paths import Automaton, find_accepted_endpoints
from edgewise.plans.frames import union_all

if TYPE_CHECKING:
    from edgewise.graph import PropertyGraph


class PathStep(NamedTuple):
    """A single edge matching one of ``types`` (any if empty) and the SQL predicate ``where``."""

    types: tuple[str, ...]
    forward: bool
    where: str


@dataclass(frozen=True)
class PathPattern:
    """A set of step sequences. A pattern with no steps matches only the zero-length path.

    Stored as a position automaton (Glushkov, 1961): each occurrence of a step is a position. A
    matching sequence starts in ``first``, takes transitions in ``follows`` and ends in ``last``.
    """

    steps: tuple[PathStep, ...] = ()
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    follows: frozenset[tuple[int, int]] = frozenset()
    may_be_empty: bool = True

    def then(self, *others: PathPattern) -> PathPattern:
        """Concatenate this pattern with ``others``, in order."""
        return reduce(PathPattern._followed_by, others, self)

    def __or__(self, other: PathPattern) -> PathPattern:
        """Match either this pattern or ``other``."""
        other = other._numbered_after(self)
        return PathPattern(
            self.steps + other.steps,
            self.first | other.first,
            self.last | other.last,
            self.follows | other.follows,
            self.may_be_empty or other.may_be_empty,
        )

    def optional(self) -> PathPattern:
        """Match this pattern zero or one times."""
        return replace(self, may_be_empty=True)

    def repeat(self, min_count: int = 1, max_count: int | None = None) -> PathPattern:
        """Match this pattern ``min_count`` to ``max_count`` times (unbounded by default)."""
        if min_count < 0 or (max_count is not None and max_count < min_count):
            raise ValueError(
                f"nothing can be repeated {min_count} to {max_count} times"
            )
        if max_count is None:
            loop = replace(
                self, follows=self.follows.union(product(self.last, self.first))
            )
            return PathPattern().then(
                *[self] * (min_count - 1), loop if min_count else loop.optional()
            )
        suffix = PathPattern()
        for _ in range(max_count - min_count):
            suffix = self.then(suffix).optional()
        return PathPattern().then(*[self] * min_count, suffix)

    def reversed(self) -> PathPattern:
        """Return a pattern that matches the same paths in reverse."""
        steps = tuple(step._replace(forward=not step.forward) for step in self.steps)
        follows = frozenset((to_pos, from_pos) for from_pos, to_pos in self.follows)
        return PathPattern(steps, self.last, self.first, follows, self.may_be_empty)

    @property
    def symbols(self) -> list[PathStep]:
        """The distinct steps, ordered by their symbol index in ``automaton``."""
        return list(dict.fromkeys(self.steps))

    def automaton(self) -> Automaton:
        """Build the automaton, merging equivalent positions into a single state."""
        symbols, start = self.symbols, -1
        successors = {
            start: set(self.first),
            **{pos: set() for pos in range(len(self.steps))},
        }
        for from_pos, to_pos in self.follows:
            successors[from_pos].add(to_pos)
        accepting = self.last | ({start} if self.may_be_empty else set())

        def get_transitions(pos: int) -> tuple[tuple[int, ...], ...]:
            targets = (
                {state_ids[p] for p in successors[pos] if self.steps[p] == s}
                for s in symbols
            )
            return tuple(tuple(sorted(states)) for states in targets)

        state_ids = dict.fromkeys(successors, 0)
        while True:
            signature_ids: dict[tuple, int] = {}
            signatures = {
                pos: (pos in accepting, get_transitions(pos)) for pos in successors
            }
            refined = {
                p: signature_ids.setdefault(sig, len(signature_ids))
                for p, sig in signatures.items()
            }
            if refined == state_ids:
                return Automaton(
                    [transitions for _, transitions in signature_ids],
                    sorted({state_ids[p] for p in accepting}),
                )
            state_ids = refined

    def _followed_by(self, other: PathPattern) -> PathPattern:
        other = other._numbered_after(self)
        return PathPattern(
            self.steps + other.steps,
            self.first | other.first if self.may_be_empty else self.first,
            self.last | other.last if other.may_be_empty else other.last,
            self.follows.union(other.follows, product(self.last, other.first)),
            self.may_be_empty and other.may_be_empty,
        )

    def _numbered_after(self, other: PathPattern) -> PathPattern:
        offset = len(other.steps)
        return replace(
            self,
            first=frozenset(pos + offset for pos in self.first),
            last=frozenset(pos + offset for pos in self.last),
            follows=frozenset(
                (from_pos + offset, to_pos + offset)
                for from_pos, to_pos in self.follows
            ),
        )


def out(*types: str, where: str = "true") -> PathPattern:
    """Match one outgoing edge of the given types, or of any type if none are given."""
    positions = frozenset([0])
    return PathPattern(
        (PathStep(types, True, where),), positions, positions, may_be_empty=False
    )


def in_(*types: str, where: str = "true") -> PathPattern:
    """Like ``out``, but match an incoming edge."""
    return out(*types, where=where).reversed()


def both(*types: str, where: str = "true") -> PathPattern:
    """Like ``out``, but match an edge in either direction."""
    return out(*types, where=where) | in_(*types, where=where)


def find_path_endpoints(
    graph: PropertyGraph,
    sources: DataFrame,
    labels: Iterable[str],
    path: PathPattern,
    each: bool = False,
    routes: bool = False,
) -> DataFrame:
    """Return the ``label`` and ``key`` of each vertex reachable from any source via ``path``.

    ``sources`` has the columns ``label`` (one of ``labels``) and ``key``. Paths only traverse
    existing vertices. ``hops`` is the shortest path length, and ``origin`` holds the label and key
    of the smallest source at that distance. With ``each``, return one row per source and endpoint.
    With ``routes``, add a ``route`` column listing the vertex ids on one shortest path.
    """
    edge_sources = [
        source for step in path.symbols for source in graph.edge_sources(*step.types)
    ]
    labels = {
        *labels,
        *(end.label for source in edge_sources for end in (source.start, source.end)),
    }
    id_scheme = _VertexIdScheme(min(labels) if len(labels) == 1 else None)
    start_ids = sources.selectExpr(f"{id_scheme.vertex('label', 'key')} AS id")
    empty_arcs = start_ids.selectExpr("id AS src", "id AS dst", "0 AS symbol").limit(0)
    arcs = union_all(
        [empty_arcs, *_iter_step_arcs(graph, path.symbols, id_scheme)]
    ).distinct()
    endpoints = find_accepted_endpoints(arcs, start_ids, path.automaton(), each, routes)
    vertex_sql = id_scheme.parts("stop")
    route_exprs = (
        [
            f"transform(route, stop -> {vertex_sql}.label || ':' || {vertex_sql}.key) route"
        ]
        if routes
        else []
    )
    return endpoints.selectExpr(
        f"inline(array({id_scheme.parts('id')}))",
        "hops",
        f"{id_scheme.parts('origin')} origin",
        *route_exprs,
    )


class _VertexIdScheme(NamedTuple):
    """Vertex id encoding for a search: label and key, or just the key if there is one label."""

    label: str | None

    def vertex(self, label: str, key: str) -> str:
        return key if self.label else f"struct({label} AS label, {key} AS key)"

    def parts(self, vertex: str) -> str:
        return (
            f"struct('{self.label}' AS label, {vertex} AS key)"
            if self.label
            else vertex
        )


def _iter_step_arcs(
    graph: PropertyGraph, steps: list[PathStep], id_scheme: _VertexIdScheme
) -> Iterator[DataFrame]:
    endpoint_ids = id_scheme.vertex("start_label", "src"), id_scheme.vertex(
        "end_label", "dst"
    )
    for symbol, step in enumerate(steps):
        if sources := graph.edge_sources(*step.types):
            edge_dfs = [
                graph.attached(graph.frame(source), source) for source in sources
            ]
            from_id, to_id = endpoint_ids if step.forward else endpoint_ids[::-1]
            edges = graph.union(sources, (), edge_dfs).where(step.where)
            yield edges.selectExpr(
                f"{from_id} AS src", f"{to_id} AS dst", f"{symbol} AS symbol"
            )
