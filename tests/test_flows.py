"""Tests for minimum cuts and disjoint paths against an augmenting-path reference implementation."""

import random
from collections import Counter

import pytest

from edgewise.algorithms import flows
from edgewise.algorithms.flows import disjoint_paths, minimum_cut
from edgewise.plans import network
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests.brute_force import check_disjoint_paths, min_cut_source_side
from tests.helpers import assert_same_rows


def generate_disjoint_graphs(seed):
    """Return the arcs, sources and targets of a disjoint union of small random graphs."""
    rng = random.Random(seed)
    arcs = []
    sources = set()
    targets = set()
    for start in range(0, 400, 10):
        vertices = range(start, start + rng.randint(4, 10))
        arcs += [tuple(rng.choices(vertices, k=2)) for _ in range(rng.randint(5, 40))]
        sources.update(rng.sample(vertices, 2))
        targets.update(rng.sample(vertices, 2))
    return arcs, sources, targets


def ids(spark, vertices):
    return create_local_df(spark, zip(vertices), "id long")


@pytest.mark.parametrize("hot_rows", [4, 100_000])
def test_disjoint_path_count_equals_minimum_cut_size(spark, hot_rows):
    arcs, sources, targets = generate_disjoint_graphs(hot_rows)
    rows = [(key, *arc) for key, arc in enumerate(arcs)]
    edges_df = create_local_df(spark, rows, "key long, src long, dst long")
    with scoped_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        path_rows = disjoint_paths(
            edges_df, ids(spark, sources), ids(spark, targets)
        ).collect()
    check_disjoint_paths(dict(enumerate(arcs)), sources, targets, path_rows)


def test_minimum_cut_respects_capacities(spark):
    (arcs, sources, targets), capacities = generate_disjoint_graphs(0), Counter()
    rows = [(*arc, 1 + n % 7) for n, arc in enumerate(arcs)]
    for src, dst, capacity in rows:
        capacities[src, dst] += capacity
    source_side = min_cut_source_side(capacities, sources, targets)
    arcs_df = create_local_df(spark, rows, "src long, dst long, capacity int")
    expected = [
        (a, b, n)
        for (a, b), n in capacities.items()
        if a in source_side and b not in source_side
    ]
    assert_same_rows(
        minimum_cut(arcs_df, ids(spark, sources), ids(spark, targets)), expected
    )


def test_hub_is_split_into_ports_of_bounded_size(spark, monkeypatch):
    captured_dfs, original_pulse = [], flows._pulse
    monkeypatch.setattr(
        flows, "_pulse", lambda df: captured_dfs.append(df) or original_pulse(df)
    )
    arcs_df = spark.range(1, 3001).selectExpr(
        "stack(2, id, 0L, 2, 0L, -id, 1) (src, dst, capacity)"
    )
    with scoped_settings(spark, {HOT_ROWS_SETTING: 500}):
        cut_df = minimum_cut(arcs_df, spark.range(1, 3001), spark.range(-3000, 0))
    assert_same_rows(cut_df, [(0, -v, 1) for v in range(1, 3001)])
    assert (
        max(
            row["count"]
            for row in captured_dfs[0].groupBy("id", "port").count().collect()
        )
        < 600
    )


def test_removes_cycles_from_path(spark):
    vertices = [1, 2, 3, 4, 3, 5, 2, 6, 7, 6, 8]
    walk = [(n, *arc) for n, arc in enumerate(zip(vertices, vertices[1:]))]
    walks_df = create_local_df(
        spark, [(walk,)], "walk array<struct<key: int, src: int, dst: int>>"
    )
    assert walks_df.selectExpr(f"{flows._WITHOUT_DETOURS}.key").first()[0] == [0, 6, 9]


def test_superstep_checkpoints_rows_per_block_not_per_arc(spark, monkeypatch):
    row_counts = []
    original_checkpoint = network.checkpoint

    def checkpoint_spy(df, **metrics):
        result = original_checkpoint(df, **metrics)
        row_counts.append(result.rows.count())
        return result

    monkeypatch.setattr(network, "checkpoint", checkpoint_spy)
    arcs_expr = (
        "stack(3, 0L, id, 3, id, -id, 2, -id, 9999L, 300) AS (src, dst, capacity)"
    )
    cut_df = minimum_cut(
        spark.range(1, 1001).selectExpr(arcs_expr), ids(spark, [0]), ids(spark, [9999])
    )
    assert_same_rows(cut_df, [(v, -v, 2) for v in range(1, 1001)])
    assert max(row_counts) < 10


@pytest.mark.parametrize(("kind", "name"), [("string", str), ("int", int)])
def test_minimum_cut_preserves_id_type_and_large_capacities(spark, kind, name):
    rows = [(name(v), name(v + 1), 2**55 + abs(v - 2)) for v in range(5)]
    arcs_df = create_local_df(spark, rows, f"src {kind}, dst {kind}, capacity long")
    cut_df = minimum_cut(
        arcs_df, *(create_local_df(spark, [(name(v),)], f"id {kind}") for v in (0, 5))
    )
    assert cut_df.dtypes == arcs_df.dtypes
    assert_same_rows(cut_df, [rows[2]])
