from itertools import pairwise

import pytest

from edgewise import (
    EdgeSource,
    End,
    GraphMapping,
    MappingError,
    PropertyGraph,
    Tables,
    VertexSource,
)
from edgewise.operators import pattern, traversal
from edgewise.plans.skew import hub_join
from edgewise.session import scoped_settings
from tests.helpers import assert_same_rows, column, partition_sizes
from tests.tiny_graph import LARGE_INT


def test_match_does_not_reuse_edges(tiny):
    two_hops = (
        tiny.match("a", "Person").out("KNOWS", "b", "first").out("KNOWS", "c", "second")
    )
    assert_same_rows(
        two_hops.where("b.key = 4").select("first.key", "second.key"), [(14, 15)]
    )


def test_bound_variable_closes_cycle(tiny):
    cycle = (
        tiny.match("a", "Person").out("KNOWS", "b").out("KNOWS", "c").out("KNOWS", "a")
    )
    assert column(cycle.select("a.key")) == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert column(tiny.match("a", "Person").out("KNOWS", "a").select("a.key")) == [4]


def test_foreign_key_edge_gives_same_matches_from_either_endpoint(tiny):
    expected = [(1, "Oslo", "LIVES_IN:Person:1"), (2, "Oslo", "LIVES_IN:Person:2")]
    expected.append((3, "Rome", "LIVES_IN:Person:3"))
    forward = tiny.match("p", "Person").out("LIVES_IN", "c", edge="e")
    backward = tiny.match("c", "City").in_("LIVES_IN", "p", edge="e")
    for matches in (forward, backward):
        assert_same_rows(matches.select("p.key", "c.name", "e.id"), expected)
    assert_same_rows(
        forward.in_("LIVES_IN", "q").select("p.key", "q.key"), [(1, 2), (2, 1)]
    )


def test_pattern_supports_branching(tiny):
    matches = tiny.match("p", "Person").out("LIVES_IN", "c").at("p").in_("KNOWS", "fan")
    assert_same_rows(matches.where("c.name = 'Rome'").select("fan.name"), [("Bo",)])


def test_optional_match_preserves_unmatched_rows(tiny):
    cities = tiny.match("c", "City").optional(
        lambda c: c.in_("LIVES_IN", "p").where("p.age > 0")
    )
    expected = [("Oslo", "Ada"), ("Oslo", "Bo"), ("Rome", None), ("Void", None)]
    assert_same_rows(cities.select("c.name", "p.name"), expected)


def test_exists_ignores_dangling_edges_and_does_not_duplicate_rows(tiny):
    people = tiny.match("p", "Person")
    assert column(people.exists(lambda p: p.out("KNOWS", "q")).select("p.key")) == [
        1,
        2,
        3,
        4,
    ]
    assert column(
        people.not_exists(lambda p: p.out("LIVES_IN", "c")).select("p.key")
    ) == [4, 5]


def test_variable_length_paths_terminate_on_cycles(tiny):
    paths = (
        tiny.match("a", "Person")
        .where("a.key = 3")
        .paths_along("KNOWS", 0, 3)
        .collect()
    )
    walks = [[step.relationship.id[-2:] for step in path.segments] for path in paths]
    short_walks = [[], ["13"], ["14"], ["14", "15"]]
    via_person_2 = [["13", edge_key] for edge_key in ("10", "10", "11")]
    assert sorted(walks) == sorted(
        short_walks + via_person_2 + [[*w, "12"] for w in via_person_2]
    )
    for path in paths:
        vertex_ids = [path.start_id, *(step.end for step in path.segments)]
        assert [step.start for step in path.segments] == vertex_ids[
            :-1
        ] and path.hops == len(vertex_ids) - 1


def test_invalid_pattern_is_rejected_at_build_time(tiny):
    people = tiny.match("p", "Person")
    with pytest.raises(MappingError):
        people.in_("LIVES_IN", "c")
    with pytest.raises(MappingError):
        tiny.match("s", "Studio")
    with pytest.raises(ValueError):
        people.at("q")
    with pytest.raises(ValueError):
        people.exists(lambda p: p.where("p.active").out("KNOWS", "q"))
    with pytest.raises(ValueError):
        people.out("KNOWS", "q; DROP")
    with pytest.raises(ValueError):
        people.out("KNOWS", "q", edge="p")
    with pytest.raises(ValueError):
        people.out("KNOWS", "q").exists(lambda q: q.out("KNOWS", "p"))


def test_undirected_hop_matches_each_parallel_edge_and_self_loop_once(tiny):
    hops = tiny.match("a", "Person").both("KNOWS", "b", "e").where("a.key IN (2, 4)")
    expected = [(2, 10, 1), (2, 10, 1), (2, 11, 1), (2, 12, 3), (4, 14, 3), (4, 15, 4)]
    assert_same_rows(hops.select("a.key", "e.key", "b.key"), expected)


def test_deduplicated_edges_match_once_and_are_not_reused_in_reverse(tiny):
    first_hop = tiny.match("a", "Person", repeats=False).both("KNOWS", "b", "there")
    cycles_df = first_hop.both("KNOWS", "a", "back").select(
        "a.key", "there.key", "back.key"
    )
    assert_same_rows(cycles_df, [(1, 10, 11), (1, 11, 10), (2, 10, 11), (2, 11, 10)])


def test_hop_over_multiple_edge_types_requires_single_target_label(tiny):
    person = tiny.match("a", "Person").where("a.key = 3")
    assert column(
        person.out(["KNOWS", "LIVES_IN"], "b", label="City").select("b.name")
    ) == ["Rome"]
    with pytest.raises(MappingError):
        person.out(["KNOWS", "LIVES_IN"], "b")


def test_whole_paths_include_labels_and_exact_properties(tiny):
    def make_node(vertex_id, **overrides):
        properties = (
            dict.fromkeys("name age tags score joined active".split()) | overrides
        )
        return {
            "id": vertex_id,
            "labels": [vertex_id.split(":")[0]],
            "properties": properties,
        }

    def make_edge(edge_id, start, end, since):
        endpoints = {"startNodeId": start["id"], "endNodeId": end["id"]}
        identity = {"id": edge_id, "type": edge_id.split(":")[0]}
        return {**identity, **endpoints, "properties": {"since": since}}

    person_4 = make_node("Person:4", age=LARGE_INT, tags=["b"], score=2.5, active=True)
    person_3 = make_node("Person:3", name="Cy 'o")
    rome = make_node("City:2", name="Rome")
    knows = make_edge("KNOWS:Person:14", person_3, person_4, 2022)
    backward_segment = {"start": person_4, "relationship": knows, "end": person_3}
    lives_in = make_edge("LIVES_IN:Person:3", person_3, rome, None)
    forward_segment = {"start": person_3, "relationship": lives_in, "end": rome}
    start = tiny.match("a", "Person").where("a.key = 4")
    walk = start.in_("KNOWS", "b").out("LIVES_IN", "c")
    paths_df = start.paths(whole=True).union(walk.paths(whole=True)).orderBy("hops")
    assert [row.asDict(recursive=True) for row in paths_df.collect()] == [
        {"start": person_4, "hops": 0, "segments": []},
        {"start": person_4, "hops": 2, "segments": [backward_segment, forward_segment]},
    ]


@pytest.mark.parametrize(("direction", "counts"), [("in", [1, 2]), ("both", [3, 5])])
def test_variable_length_paths_respect_direction(tiny, direction, counts):
    start = tiny.match("p", "Person", repeats=False).where("p.key = 3")
    paths = start.paths_along("KNOWS", 1, 2, direction=direction).collect()
    assert [sum(path.hops == hops for path in paths) for hops in (1, 2)] == counts
    assert all(a.end == b.start for path in paths for a, b in pairwise(path.segments))


@pytest.mark.parametrize("style", ["pattern", "traversal"])
def test_paths_through_hub_are_distributed_across_partitions(spark, style):
    table_dfs = {
        "vertices": spark.range(-1500, 1501),
        "edges": spark.range(1, 1501).selectExpr(
            "stack(2, id, id, 0L, -id, 0L, -id) AS (k, a, b)"
        ),
    }
    edge_source = EdgeSource("E", "edges", End("V", "a"), End("V", "b"), "k")
    mapping = GraphMapping("star", [VertexSource("V", "vertices", "id")], [edge_source])
    graph = PropertyGraph(mapping, Tables(spark, table_dfs))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_dfs = []
        module = pattern if style == "pattern" else traversal
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                module,
                "hub_join",
                lambda *args: joined_dfs.append(hub_join(*args)) or joined_dfs[-1],
            )
            if style == "pattern":
                paths_df = graph.match("v", "V").paths_along("E", 2, 2)
            else:
                paths_df = graph.V().repeat(lambda step: step.out("E"), 2).rows
        sizes = partition_sizes(joined_dfs[0])
        assert paths_df.count() == sum(sizes) == 1500**2 and max(sizes) < 0.35 * sum(
            sizes
        )
