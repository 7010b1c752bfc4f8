"""Convert a regular expression to a Boolean trigram query that every match satisfies."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from re import _parser as regex_syntax

_MAX_ALTERNATIVES = 16


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (``&``) or OR (``|``) of lowercase trigrams and subqueries."""

    operator: str
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def render(self, render_postings: Callable[[str], str]) -> str:
        """Render the query as a bitwise expression over each trigram's postings."""
        operands = (
            render_postings(t) if isinstance(t, str) else t.render(render_postings)
            for t in self.terms
        )
        return f"({f' {self.operator} '.join(operands)})"


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return the query that lowercased text must satisfy, or None if no trigram is required."""
    return _build_required_query(
        *_analyse_sequence(regex_syntax.parse(pattern, re.ASCII))
    )


def can_match_empty(pattern: str) -> bool:
    return regex_syntax.parse(pattern, re.ASCII).getwidth()[0] == 0


# The exact set of strings that a pattern matches if that set is small, otherwise a trigram query.
_RegexInfo = tuple[set[str] | None, TrigramQuery | None]


def _analyse_sequence(sequence: Iterable[tuple]) -> _RegexInfo:
    """Analyse a concatenation by extending its set of exact matches one item at a time.

    When the set can't be extended, convert it to a required query and start a new set.
    """
    strings, required_queries, is_exact = {""}, [], True
    for opcode, argument in sequence:
        exact, query = _analyse_item(str(opcode), argument)
        if exact is not None and len(exact) * len(strings) <= _MAX_ALTERNATIVES:
            strings = {prefix + suffix for prefix in strings for suffix in exact}
        else:
            required_queries += [_build_required_query(strings, None), query]
            strings, is_exact = exact or {""}, False
    return (
        (strings, None)
        if is_exact
        else (None, _all([*required_queries, _build_required_query(strings, None)]))
    )


def _analyse_item(opcode: str, argument) -> _RegexInfo:
    if opcode == "LITERAL":
        return _characters([argument]), None
    if opcode == "IN" and all(
        str(member_op) in ("LITERAL", "RANGE") for member_op, _ in argument
    ):
        ranges = [
            value if str(member_op) == "RANGE" else (value, value)
            for member_op, value in argument
        ]
        return (
            _characters(
                [code for low, high in ranges for code in range(low, high + 1)]
            ),
            None,
        )
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, None
    if opcode == "SUBPATTERN":
        return _analyse_sequence(argument[-1])
    if opcode == "BRANCH":
        return _analyse_alternation(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode.endswith("_REPEAT"):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([_analyse_sequence(body), ({""}, None)])
        return None, _build_required_query(
            *_analyse_sequence(list(body) * min(min_repeats, 3))
        )
    return None, None


def _characters(code_points: Sequence[int]) -> set[str] | None:
    """Return the lowercased characters, or None if there are too many or any is non-ASCII.

    Only ASCII is indexed, because only ASCII lowercases the same way in every engine and context.
    """
    lowercase_chars = {chr(code).lower() for code in code_points}
    return (
        lowercase_chars
        if max(code_points) < 128 and len(lowercase_chars) <= _MAX_ALTERNATIVES // 2
        else None
    )


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(exact is not None for exact, _ in branches):
        strings = set().union(*(exact for exact, _ in branches))
        if len(strings) <= _MAX_ALTERNATIVES:
            return strings, None
    return None, _any_of([_build_required_query(*branch) for branch in branches])


def _build_required_query(
    strings: set[str] | None, query: TrigramQuery | None
) -> TrigramQuery | None:
    if strings is None:
        return query
    return _any_of(
        [_all([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    )


def _all(terms: list) -> TrigramQuery | None:
    return _combine_terms("&", [term for term in terms if term is not None])


def _any_of(terms: list) -> TrigramQuery | None:
    return None if None in terms else _combine_terms("|", terms)


def _combine_terms(operator: str, terms: list) -> TrigramQuery | None:
    unique_terms = tuple(dict.fromkeys(terms))
    if len(unique_terms) == 1 and isinstance(unique_terms[0], TrigramQuery):
        return unique_terms[0]
    return TrigramQuery(operator, unique_terms) if unique_terms else None
