"""Algorithm tests on topologies the sample tables lack: long chains, hubs, cliques and cycles."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest

from edgewise.algorithms import (
    centrality,
    communities,
    components,
    cores,
    forests,
    path_counts,
    paths,
    sampling,
    sketches,
    triangles,
)
from edgewise.algorithms.hierarchy import find_roots
from edgewise.learning.embeddings import embed_vertices
from edgewise.operators import overlap
from edgewise.plans import network, skew
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests import brute_force
from tests.helpers import assert_same_rows


def make_arcs_df(spark, arcs):
    return create_local_df(spark, arcs, "src bigint, dst bigint")


def make_ids_df(spark, ids):
    return create_local_df(spark, zip(ids), "id bigint")


def random_edges(seed, vertices, count):
    """Generate edges, allowing self-loops and duplicates, with a third of endpoints on hubs 0 and 1."""
    rng = random.Random(seed)

    def sample_endpoint():
        return rng.randrange(2 if rng.random() < 1 / 3 else vertices)

    return [(sample_endpoint(), sample_endpoint()) for _ in range(count)]


def simple_arcs(edges):
    return sorted({(a, b) for a, b in edges if a != b})


def simple_pairs(edges):
    return simple_arcs(tuple(sorted(edge)) for edge in edges)


def test_connected_components_contracts_long_chains(spark):
    shuffled_ids = random.Random(0).sample(range(1000, 1200), 200)
    edges = [*pairwise(range(400)), *pairwise(shuffled_ids), (7000, 7000)]
    result_df = components.connected_components(make_arcs_df(spark, edges), steps=5)
    expected = (
        [(v, 0) for v in range(400)]
        + [(v, 1000) for v in shuffled_ids]
        + [(7000, 7000)]
    )
    assert_same_rows(result_df, expected)


def test_strong_components_of_linked_cycles(spark):
    cycle_arcs = [
        (3 * cycle + i, 3 * cycle + (i + 1) % 3) for cycle in range(5) for i in range(3)
    ]
    arcs = [
        *cycle_arcs,
        *pairwise(range(0, 15, 3)),
        (1, 50),
        (50, 7),
        (60, 0),
        (14, 70),
    ]
    vertices = {v for arc in arcs for v in arc}
    components_df = components.strong_components(make_arcs_df(spark, arcs))
    expected = brute_force.strong_component_labels(
        brute_force.build_adjacency(vertices, arcs)
    )
    result_df = components.with_singletons(make_ids_df(spark, vertices), components_df)
    assert_same_rows(result_df, brute_force.with_component_sizes(expected))


def test_find_roots_with_deep_chain_and_cycle(spark):
    parents = [
        (0, None),
        *((v + 1, v) for v in range(300)),
        (-1, -2),
        (-2, -1),
        (-3, -1),
    ]
    result_df = find_roots(
        create_local_df(spark, parents, "id bigint, parent bigint"), routes=True
    )
    expected = [(v, 0, v, list(range(v + 1))) for v in range(301)]
    assert_same_rows(
        result_df, expected + [(v, None, None, None) for v in (-1, -2, -3)]
    )


def test_core_numbers_of_clique_and_star(spark):
    pairs = simple_pairs(
        [*combinations(range(8), 2), *((7, v) for v in range(8, 60)), (8, 9)]
    )
    neighbours = brute_force.build_undirected_adjacency(range(60), pairs)
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    assert_same_rows(cores.core_numbers(make_arcs_df(spark, pairs)), expected)


@pytest.mark.parametrize(("hub_walks", "broadcast"), [(14, False), (None, True)])
def test_trail_counts_with_and_without_hubs(spark, monkeypatch, hub_walks, broadcast):
    monkeypatch.setattr(skew, "_BLOCK_ROWS", 2)
    edges = random_edges(1, vertices=25, count=70)
    trail_targets = defaultdict(list)
    for hops in (1, 2, 3):
        for trail in permutations(edges, hops):
            if all(a[1] == b[0] for a, b in pairwise(trail)):
                trail_targets[trail[0][0], hops].append(trail[-1][1])
    arcs_df = (
        make_arcs_df(spark, edges)
        .groupBy("src", "dst")
        .count()
        .toDF("src", "dst", "ways")
    )
    with scoped_settings(spark, {} if broadcast else {BROADCAST_BYTES_SETTING: 0}):
        counts_df = path_counts.count_trails(
            arcs_df, make_ids_df(spark, range(25)), hub_walks
        )
    assert_same_rows(
        counts_df,
        [
            (*key, len(targets), len(set(targets)))
            for key, targets in trail_targets.items()
        ],
    )


@pytest.mark.parametrize(("most", "hub_walks"), [(1, 12), (3, None), (4, 12)])
def test_pair_distances_with_and_without_hubs(spark, most, hub_walks):
    arcs = simple_arcs(random_edges(2, vertices=30, count=70))
    expected = {pair: (None, 0) for pair in permutations(range(30), 2)}
    walks = [[v] for v in range(30)]
    for hops in range(1, most + 1):
        walks = [[*walk, b] for walk in walks for a, b in arcs if a == walk[-1]]
        for pair, num_walks in Counter((walk[0], walk[-1]) for walk in walks).items():
            if expected.get(pair) == (None, 0):
                expected[pair] = (hops, num_walks)
    pairs_df = make_arcs_df(spark, expected).toDF("origin", "goal")
    result_df = path_counts.pair_distances(
        make_arcs_df(spark, arcs), pairs_df, most, hub_walks
    )
    assert_same_rows(result_df, [(*pair, *result) for pair, result in expected.items()])


@pytest.mark.parametrize("bound", [Fraction(1, 5), Fraction(2, 3), Fraction(1)])
def test_similar_sets_at_different_jaccard_thresholds(spark, bound, monkeypatch):
    monkeypatch.setattr(skew, "_BLOCK_ROWS", 3)
    rng = random.Random(4)
    sets = [set(rng.sample(range(9), rng.randint(1, 7))) for _ in range(50)]
    rows = [(owner, member) for owner, members in enumerate(sets) for member in members]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= bound
    ]
    result_df = overlap.find_similar_sets(
        make_arcs_df(spark, rows).toDF("owner", "member"), bound
    )
    assert_same_rows(result_df, expected)


def test_member_common_to_all_sets_generates_no_pairs(spark):
    rows = [(owner, member) for owner in range(3000) for member in (-1, owner // 2)]
    shared_df = overlap.find_shared_members(
        make_arcs_df(spark, rows).toDF("owner", "member")
    )
    assert_same_rows(
        shared_df, [(a, a + 1, m) for a in range(0, 3000, 2) for m in (-1, a // 2)]
    )


def test_large_triangle_counts_are_estimated_by_sampling(spark):
    pairs = [
        pair
        for start in range(0, 30_000, 10)
        for pair in combinations(range(start, start + 10), 2)
    ]
    estimate_df = triangles.estimate_triangles(
        make_arcs_df(spark, pairs), first_sample=500
    )
    estimate = estimate_df.first().triangle_estimate
    assert estimate != 360_000 and estimate == pytest.approx(360_000, rel=0.1)


def test_top_receiver_counts_are_exact_without_heavy_hitters(spark):
    edges_df = spark.range(120_005).selectExpr("id % 60000 AS dst")
    result_df = sketches.estimate_top_receivers(edges_df, 6).select(
        "id", "count_estimate"
    )
    assert_same_rows(result_df, [(0, 3), (1, 3), (2, 3), (3, 3), (4, 3), (5, 2)])


def test_louvain_finds_ring_of_cliques_regardless_of_partitioning(spark):
    cliques = [
        pair
        for start in range(0, 48, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    pairs_df = make_arcs_df(
        spark,
        [*cliques, *((start + 7, start + 8) for start in range(0, 40, 8)), (0, 47)],
    )
    for num_partitions in (1, 5):
        members_df, modularity = communities.louvain(
            pairs_df.repartition(num_partitions)
        )
        assert_same_rows(members_df, [(v, v // 8 * 8) for v in range(48)])
        assert modularity == pytest.approx(28 / 29 - 1 / 6)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_neighbours(df, 2, seed),
        lambda df, seed: sampling.random_walks(
            df.sparkSession.range(9), df, 2, 9, seed
        ),
        lambda df, seed: embed_vertices(df, 4, 1, seed).selectExpr(
            "id", "embedding[0]"
        ),
    ],
    ids=["neighbours", "walks", "embeddings"],
)
def test_random_results_depend_only_on_seed(spark, draw):
    pairs = simple_pairs(random_edges(5, vertices=20, count=90))
    baseline = draw(make_arcs_df(spark, pairs), 1).collect()
    assert_same_rows(draw(make_arcs_df(spark, pairs[::-1]).repartition(3), 1), baseline)
    assert sorted(draw(make_arcs_df(spark, pairs), 2).collect()) != sorted(baseline)


@pytest.fixture
def checkpoints(monkeypatch):
    """Record the row count of each superstep's checkpoint."""
    row_counts = []
    original_checkpoint = network.checkpoint

    def checkpoint_spy(df, **metrics):
        result = original_checkpoint(df, **metrics, written="count(1)")
        row_counts.append(result.metrics.pop("written"))
        return result

    monkeypatch.setattr(network, "checkpoint", checkpoint_spy)
    return row_counts


def add_chains(edges):
    """Add a 500-vertex pendant chain, an attached cycle, an isolated chain and an isolated cycle."""
    walks = [[2, *range(1000, 1500)], [0, *range(2000, 2040), 0], range(3000, 3030)]
    return [
        *edges,
        *(arc for walk in [*walks, [4000, 4001, 4002, 4000]] for arc in pairwise(walk)),
    ]


def test_core_numbers_converge_in_few_supersteps_on_long_chain(spark, checkpoints):
    pairs = simple_pairs(add_chains(random_edges(6, vertices=200, count=900)))
    neighbours = brute_force.build_undirected_adjacency(
        {v for pair in pairs for v in pair}, pairs
    )
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    assert_same_rows(cores.core_numbers(make_arcs_df(spark, pairs)), expected)
    assert len(checkpoints) < 20


@pytest.mark.parametrize("hot_rows", [40, 100_000])
def test_core_numbers_converge_in_few_supersteps_on_deep_trees(
    spark, checkpoints, hot_rows
):
    cliques = [*combinations(range(5), 2), *combinations(range(5, 9), 2)]
    # A branching chain, a path between the cliques, a chain ending in a cycle, and another cycle.
    chains = [
        [0, *range(1000, 1400)],
        [1200, *range(2000, 2100)],
        [1, *range(3000, 3100), 5],
        [2, *range(4000, 4100), 4050],
        [3050, *range(5000, 5050), 3050],
        [3020, *range(6000, 6100)],
    ]
    # Attach a leaf to every vertex, so degree-2 chains only appear once the leaves are pruned.
    leaves = [(v, -v) for chain in chains for v in chain]
    pairs = simple_pairs(
        [*cliques, *leaves, *(pair for chain in chains for pair in pairwise(chain))]
    )
    neighbours = brute_force.build_undirected_adjacency(
        {v for pair in pairs for v in pair}, pairs
    )
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    with scoped_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        assert_same_rows(cores.core_numbers(make_arcs_df(spark, pairs)), expected)
    assert len(checkpoints) < 70


def test_strong_components_converge_in_few_supersteps_on_long_chain(spark, checkpoints):
    tree = [(5000 + child // 3, 5000 + child) for child in range(1, 400)]
    arcs = simple_arcs(add_chains([*random_edges(7, vertices=40, count=120), *tree]))
    vertices = {v for arc in arcs for v in arc}
    components_df = components.strong_components(make_arcs_df(spark, arcs))
    expected = brute_force.with_component_sizes(
        brute_force.strong_component_labels(brute_force.build_adjacency(vertices, arcs))
    )
    assert_same_rows(
        components.with_singletons(make_ids_df(spark, vertices), components_df),
        expected,
    )
    assert len(checkpoints) < 30 and sum(size > 200 for size in checkpoints) == 1


def test_slowly_converging_core_numbers_checkpoint_only_changed_bounds(
    spark, checkpoints
):
    triangle_strip = [(v, v + offset) for v in range(36) for offset in (1, 2)]
    cliques = [
        pair
        for start in range(100, 1100, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    neighbours = brute_force.build_undirected_adjacency(
        [*range(38), *range(100, 1100)], triangle_strip + cliques
    )
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    assert_same_rows(
        cores.core_numbers(make_arcs_df(spark, triangle_strip + cliques)), expected
    )
    # The full state is checkpointed until a step has few changes, then once more to merge the deltas.
    assert len(checkpoints) == 20
    assert [step for step, size in enumerate(checkpoints) if size > 38] == [0, 1, 2, 15]


def test_betweenness_checkpoints_each_level_once(spark, checkpoints):
    arcs = [*((0, v) for v in range(100, 1100)), *((v, 1) for v in range(100, 1100))]
    result_df = centrality.landmark_betweenness(
        make_arcs_df(spark, [*arcs, *pairwise(range(1, 18))]), [0]
    )
    expected = [(0, 0.0, 0), *((v, 17 / 1000, 1) for v in range(100, 1100))]
    assert_same_rows(result_df, expected + [(v, 17.0 - v, 1) for v in range(1, 18)])
    assert sum(checkpoints) < 4 * len(expected)


def test_cut_vertices_of_sparse_graph_with_long_chains(spark):
    pairs = simple_pairs(add_chains(random_edges(8, vertices=300, count=330)))
    neighbours = brute_force.build_undirected_adjacency(
        {v for pair in pairs for v in pair}, pairs
    )
    assert_same_rows(
        forests.cut_vertices(make_arcs_df(spark, pairs)),
        brute_force.vertex_removal_impact(neighbours),
    )


def test_core_numbers_avoid_per_vertex_checkpoints_on_large_graph(spark, checkpoints):
    hub_edges = [(hub, v) for hub in (-1, -2) for v in range(hub + 1, 300, -hub)]
    pairs = simple_pairs([*random_edges(9, vertices=300, count=1500), *hub_edges])
    neighbours = brute_force.build_undirected_adjacency(
        {v for pair in pairs for v in pair}, pairs
    )
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    with scoped_settings(spark, {HOT_ROWS_SETTING: 30}):
        assert_same_rows(cores.core_numbers(make_arcs_df(spark, pairs)), expected)
    assert max(checkpoints) < 10


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_core_numbers_resume_from_block_bounds_after_step_limit(spark, monkeypatch):
    monkeypatch.setattr(cores, "_MOST_STEPS_IN_BLOCKS", 5)
    triangle_strip = [(v, v + offset) for v in range(20) for offset in (1, 2)]
    pairs = [*triangle_strip, *combinations(range(100, 106), 2), (10, 100), (11, 200)]
    neighbours = brute_force.build_undirected_adjacency(
        {v for pair in pairs for v in pair}, pairs
    )
    expected = [
        (v, len(neighbours[v]), core)
        for v, core in brute_force.compute_core_numbers(neighbours).items()
    ]
    assert_same_rows(cores.core_numbers(make_arcs_df(spark, pairs)), expected)
