"""Test the reachability index, condensation and topological levels against brute-force search."""

import random
from functools import cache
from itertools import product
from math import log2

import pytest

from edgewise import Store
from edgewise.algorithms import reachability
from edgewise.algorithms.condensation import condense, topological_levels
from edgewise.algorithms.reachability import ReachabilityIndex, build_two_hop_labels
from edgewise.operators.topology import get_single_label_edges
from edgewise.plans.network import SuperstepRunner
from edgewise.sources.tables import create_local_df
from tests.brute_force import build_adjacency, reachable_vertices
from tests.helpers import assert_same_rows

ARC_SCHEMA = "src long, dst long"


def counted(monkeypatch, target, name):
    """Spy on the named function and return a list that records one entry per call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(name) or original(*args, **kwargs),
    )
    return calls


def test_saved_index_matches_reference_for_all_pairs(spark, tmp_path):
    rng = random.Random(7)
    arcs = [tuple(sorted(rng.sample(range(40), 2))) for _ in range(70)]
    arcs += [arc[::-1] for arc in arcs[:3]] + [
        arcs[5],
        (8, 8),
        (41, 41),
        (42, 43),
        (43, 42),
    ]
    successors = build_adjacency(range(45), arcs)
    reachable = {
        v: set().union(*(reachable_vertices(successors, w) for w in successors[v]))
        for v in range(45)
    }
    pairs = [*product([*successors, None], repeat=2), (8, 8)]

    ReachabilityIndex.build(create_local_df(spark, arcs, ARC_SCHEMA)).write(
        Store(spark, tmp_path)
    )
    pairs_df = create_local_df(spark, pairs, "other long, unit long")
    index = ReachabilityIndex.read(Store(spark, tmp_path))
    result = index.answer(pairs_df, "other", "unit", "to", "fro")
    expected = [
        (a, b, b in reachable.get(a, ()), a in reachable.get(b, ())) for a, b in pairs
    ]
    assert_same_rows(result, expected)


def test_index_extends_incrementally_from_new_arcs_only(spark):
    initial_arcs = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 4),
        (6, 7),
        (8, 8),
        (10, 11),
        (11, 10),
    ]
    # Merge two cycles, connect two components, then add a vertex, a self-loop and redundant arcs.
    new_arcs = [(5, 2), (7, 3), (4, 0), (6, 6), (1, 5), (1, 5)]
    successors = build_adjacency(range(12), initial_arcs + new_arcs)
    reachable = {
        v: set().union(*(reachable_vertices(successors, w) for w in successors[v]))
        for v in range(12)
    }
    pairs = list(product(successors, repeat=2))

    index = ReachabilityIndex.build(create_local_df(spark, initial_arcs, ARC_SCHEMA))
    assert index.extended(create_local_df(spark, [(1, 5), (4, 4)], ARC_SCHEMA)) is index
    extended_index = index.extended(create_local_df(spark, new_arcs, ARC_SCHEMA))
    result = extended_index.answer(
        create_local_df(spark, pairs, ARC_SCHEMA), "src", "dst"
    )
    assert_same_rows(result, [(a, b, b in reachable[a]) for a, b in pairs])
    assert_same_rows(extended_index.members, [(2, 1), (3, 1), (4, 1), (5, 1), (11, 10)])
    assert_same_rows(extended_index.cyclic, zip([1, 6, 8, 10]))


def test_pass_count_and_label_size_are_logarithmic_for_chain_and_hub(
    spark, monkeypatch
):
    length = 2000
    passes = counted(monkeypatch, reachability, "_filed")
    chain = spark.range(length).selectExpr("id AS src", "id + 1 AS dst")
    hub = spark.range(2, 5002).selectExpr(
        "stack(2, -id, -1L, -1L, -id - 10000) AS (src, dst)"
    )
    labels = {row.id: row for row in build_two_hop_labels(chain.union(hub)).collect()}
    assert len(passes) < 2 * log2(length)
    assert max(len(row.outs + row.ins) for row in labels.values()) < 3 * log2(length)
    assert all(row.outs + row.ins == [-1] for row in labels.values() if row.id < -1)
    for a, b in product(range(0, length + 1, 40), repeat=2):
        assert (a <= b) == bool({a, *labels[a].outs} & {b, *labels[b].ins})


def test_deep_ladder_graph_needs_fewer_supersteps_than_levels(spark, monkeypatch):
    rng = random.Random(2)
    steps = counted(monkeypatch, SuperstepRunner, "advance")
    arcs = {(v, v + 2) for v in range(70)} | {(v, v + 1) for v in range(0, 72, 2)}
    arcs |= {tuple(sorted(rng.sample(range(70, 80), 2))) for _ in range(60)}

    @cache
    def get_level(vertex):
        return max(
            (get_level(src) + 1 for src, dst in arcs if dst == vertex), default=0
        )

    result = topological_levels(create_local_df(spark, arcs, ARC_SCHEMA), steps=6)
    assert_same_rows(result, [(vertex, get_level(vertex)) for vertex in range(80)])
    assert len(steps) < get_level(79) / 2


def test_deep_graph_is_contracted_before_condensation(spark, monkeypatch):
    steps = counted(monkeypatch, SuperstepRunner, "keep")
    arcs = [(v, v + 2) for v in range(40)] + [(v, v + 1) for v in range(0, 42, 2)]
    arcs += [(39, 22), (9, 8), (20, 14), (3, 3)]
    successors = build_adjacency(range(42), arcs)
    reachable = {v: reachable_vertices(successors, v) for v in successors}
    scc_ids = {v: min(w for w in reachable[v] if v in reachable[w]) for v in successors}
    result = condense(create_local_df(spark, arcs, ARC_SCHEMA), steps=6)
    assert_same_rows(
        result.members, [pair for pair in scc_ids.items() if pair[0] != pair[1]]
    )
    assert_same_rows(result.cyclic, zip([3, 8, 14, 22]))
    assert_same_rows(
        result.arcs,
        {(scc_ids[a], scc_ids[b]) for a, b in arcs if scc_ids[a] != scc_ids[b]},
    )
    assert len(steps) < 20


def test_topological_levels_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        topological_levels(create_local_df(spark, [(0, 1), (1, 2), (2, 1)], ARC_SCHEMA))


def test_get_single_label_edges_rejects_multiple_labels(tiny):
    with pytest.raises(ValueError, match="several labels"):
        get_single_label_edges(tiny)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_two_hop_labelling_skips_finalized_entries_and_prunes_redundant_ones(
    spark, monkeypatch
):
    row_counts = []
    original_filed = reachability._filed

    def filed_spy(paths, *args):
        row_counts.append(paths.count())
        return original_filed(paths, *args)

    monkeypatch.setattr(reachability, "_filed", filed_spy)
    spokes = [arc for v in range(100, 600) for arc in ((v, 6), (6, -v))]
    # The last arc is implied by the chain through the hub, which takes several passes to detect.
    arcs = [*spokes, *((v, v + 1) for v in range(12)), (0, 12)]
    labels = {
        row.id: row
        for row in build_two_hop_labels(
            create_local_df(spark, arcs, ARC_SCHEMA)
        ).collect()
    }
    assert len(row_counts) > 2 and max(row_counts[1:]) < 100
    assert 12 not in labels[0].outs and 0 not in labels[12].ins
    for a, b in product(range(13), repeat=2):
        assert (a <= b) == bool({a, *labels[a].outs} & {b, *labels[b].ins})
