"""Check unbounded path patterns against Python regular expressions and a breadth-first search."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise import (
    EdgeSource,
    End,
    GraphMapping,
    PathPattern,
    PropertyGraph,
    Tables,
    VertexSource,
    both,
    in_,
    out,
)
from edgewise.algorithms.regular_paths import find_accepted_endpoints
from edgewise.jobs.ownership import MONEY_TRAIL
from edgewise.plans import network
from edgewise.plans.scratch import save
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows

# Pair each path pattern with an equivalent regex. Uppercase letters are edges traversed in reverse.
LETTERS = {"a": out("a"), "b": out("b"), "A": in_("a"), "B": in_("b")}
STEPS = [*zip(LETTERS.values(), LETTERS), (both("a"), "[aA]"), (PathPattern(), "")]
WORDS = [
    "".join(word) for length in range(5) for word in product(LETTERS, repeat=length)
]


def combined(parts):
    def repeat_part(part, min_count, extra_count):
        max_count = None if extra_count is None else min_count + extra_count
        return part[0].repeat(
            min_count, max_count
        ), f"(?:{part[1]}){{{min_count},{max_count}}}".replace("None", "")

    return st.one_of(
        st.builds(lambda a, b: (a[0].then(b[0]), a[1] + b[1]), parts, parts),
        st.builds(lambda a, b: (a[0] | b[0], f"(?:{a[1]}|{b[1]})"), parts, parts),
        st.builds(lambda a: (a[0].optional(), f"(?:{a[1]})?"), parts),
        st.builds(repeat_part, parts, st.integers(0, 2), st.none() | st.integers(0, 2)),
    )


def accepted_words(pattern):
    automaton = pattern.automaton()
    letters = [
        step.types[0] if step.forward else step.types[0].upper()
        for step in pattern.symbols
    ]
    states = {"": {0}}
    for word in WORDS[1:]:
        transitions = (
            dict(zip(letters, automaton.moves[state])) for state in states[word[:-1]]
        )
        states[word] = {
            state for by_letter in transitions for state in by_letter.get(word[-1], ())
        }
    return {word for word in WORDS if states[word].intersection(automaton.accepting)}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.recursive(st.sampled_from(STEPS), combined, max_leaves=5))
def test_pattern_accepts_same_words_as_equivalent_regex(pattern_and_regex):
    pattern, regex = pattern_and_regex
    assert accepted_words(pattern) == set(filter(re.compile(regex).fullmatch, WORDS))
    assert accepted_words(pattern.reversed()) == {
        word[::-1].swapcase() for word in accepted_words(pattern)
    }


def test_automaton_merges_equivalent_states():
    assert len(MONEY_TRAIL.automaton().moves) == 3
    assert len((out("a") | out("b") | both("c")).repeat(0).automaton().moves) == 1
    with pytest.raises(ValueError):
        out("a").repeat(3, 2)


def reference_distances(arcs, source, automaton):
    distances, visited, frontier, hops = {}, set(), {(source, 0)}, 0
    while frontier:
        distances = {
            v: hops for v, state in frontier if state in automaton.accepting
        } | distances
        visited |= frontier
        transitions = (
            (b, automaton.moves[q][s])
            for v, q in frontier
            for a, b, s in arcs
            if a == v
        )
        frontier, hops = {
            (v, state) for v, states in transitions for state in states
        } - visited, hops + 1
    return distances


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("each", [False, True])
def test_search_terminates_on_cycles_and_has_no_depth_limit(spark, each):
    rng = random.Random(3)
    arcs = [
        (rng.choice([0, *range(12)]), *map(rng.randrange, (12, 2))) for _ in range(40)
    ]
    # The automaton only reaches the state needed to exit this cycle on the second traversal.
    arcs += [(20 + n, 20 + (n + 1) % 7, 0) for n in range(7)] + [(25, 30, 1)]
    automaton = out("a").then(out("a")).repeat().then(out("b")).repeat().automaton()
    sources = [0, 3, 5, 20, 99]
    expected = [
        (v, hops, s)
        for s in sources
        for v, hops in reference_distances(arcs, s, automaton).items()
    ]
    assert (30, 13, 20) in expected
    result_df = find_accepted_endpoints(
        create_local_df(spark, arcs, "src long, dst long, symbol int"),
        create_local_df(spark, zip([*sources, 3]), "id long"),
        automaton,
        each,
    )
    nearest_by_vertex = {row[0]: row for row in sorted(expected, reverse=True)}
    assert_same_rows(result_df, expected if each else nearest_by_vertex.values())


def test_traversal_follows_path_pattern_across_labels(spark, tiny):
    contact_cities = (
        out("KNOWS", where="since IS NOT NULL").repeat(0).then(out("LIVES_IN"))
    )
    people = tiny.V(["Person:2", "Person:3", "Person:4"]).keep(who="key")
    with scoped_settings(spark, {HOT_ROWS_SETTING: 2}):
        result_df = people.along(contact_cities, "steps", "via").project(
            "who", "name", "steps", "via"
        )
    expected = [
        (2, "Oslo", 1, ["Person:2", "City:1"]),
        (3, "Rome", 1, ["Person:3", "City:2"]),
    ]
    assert_same_rows(
        result_df, [*expected, (3, "Oslo", 2, ["Person:3", "Person:1", "City:1"])]
    )


def test_route_can_revisit_vertex(tiny):
    even_hops = out("KNOWS").repeat(2, 2).repeat()
    result_df = (
        tiny.V(["Person:1"], ["Person"])
        .nearest_along(even_hops, route="via")
        .project("key", "via")
    )
    walks = {3: "123", 2: "12312", 4: "12344", 1: "1231231"}
    assert_same_rows(
        result_df, [(key, [f"Person:{n}" for n in walk]) for key, walk in walks.items()]
    )


def test_repeat_runs_arbitrary_step_to_fixed_point(tiny):
    people = tiny.V(["Person:1", "Person:3", "Person:5"]).keep(start="name")
    reachable = people.repeat(
        lambda step: step.out("KNOWS").where("key != 2 OR start = 'Ada'")
    )
    expected = [
        ("Ada", 1),
        ("Ada", 2),
        ("Ada", 3),
        ("Ada", 4),
        ("Cy 'o", 1),
        ("Cy 'o", 4),
    ]
    assert_same_rows(reachable.project("start", "key"), expected)


def test_repeat_writes_only_new_rows_per_iteration(spark, monkeypatch):
    written_counts = []

    def save_and_record_count(df, **metrics):
        saved = save(df, **metrics, size="count(1)")
        written_counts.append(saved.metrics["size"])
        return saved

    monkeypatch.setattr(network, "save", save_and_record_count)
    # A seven-vertex cycle whose first vertex also has an edge to every vertex outside the cycle.
    stops_df = spark.range(507).selectExpr(
        "id AS n", "if(id < 7, pmod(id - 1, 7), 0) AS previous"
    )
    edge_source = EdgeSource(
        "NEXT", "stops", End("Stop", "previous"), End("Stop", "n"), key="n"
    )
    mapping = GraphMapping(
        "ring", [VertexSource("Stop", "stops", key="n")], [edge_source]
    )
    start = PropertyGraph(mapping, Tables(spark, {"stops": stops_df})).V(["Stop:0"])
    reachable = start.keep(note="string(NULL)").repeat(lambda step: step.out("NEXT"))
    assert_same_rows(
        reachable.project("key", "note"), [(key, None) for key in range(507)]
    )
    # The outputs of the first six iterations are compacted into one table after the seventh.
    assert written_counts == [501, 1, 1, 1, 1, 1, 1, 506, 0]


def test_unknown_edge_type_matches_only_zero_length_path(tiny):
    reachable = tiny.V(["City:1"]).nearest_along(out("FLIES_TO").repeat(0))
    assert_same_rows(
        reachable.project("id", "hops", "origin"), [("City:1", 0, ("City", 1))]
    )


def test_path_endpoint_binds_new_variable_or_closes_cycle(tiny):
    start = tiny.match("a", "Person")
    chain = out("KNOWS").repeat()
    assert_same_rows(start.along(chain, "a").select("a.key"), zip([1, 2, 3, 4]))
    matches = start.where("a.key > 2").along(chain.reversed(), "b").out("LIVES_IN", "c")
    expected = [
        (a, *rest) for a in (3, 4) for rest in [(1, "Oslo"), (2, "Oslo"), (3, "Rome")]
    ]
    assert_same_rows(matches.select("a.key", "b.key", "c.name"), expected)
