"""Tests for nearest-neighbour search against a brute-force reference."""

from dataclasses import replace
from math import inf, nan

import numpy as np
import pytest

from edgewise.llm import neighbours
from edgewise.llm.kernels import search_graph
from edgewise.llm.neighbours import (
    GraphSettings,
    build_index,
    find_nearest_neighbours,
    search,
)
from edgewise.sources.tables import create_local_df
from tests.llm import plain_versions as plain

SMALL_GRAPH_SETTINGS = GraphSettings(
    shard_size=700, degree=12, proposals=24, beam=24, block_size=40
)


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    conflicting_cols = (
        "id",
        "length",
        "shard",
        "group",
        "score",
        "rank",
        "count",
        "`odd.name`",
    )
    return vectors_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in conflicting_cols)
    )


def generate_vectors(kind, count=2000, dim=24):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dim))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (count, 1))
    if kind == "hot groups":
        vectors[::3] = vectors[0]
        vectors[1::3] = vectors[1] + 0.01 * vectors[1::3]
    return dict(enumerate(vectors.astype(np.float32).tolist()))


def compute_recall(rows, vectors, k):
    ground_truth = plain.top_k_inner_products(
        vectors, [i for i in vectors if i % 20 == 0], k
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    assert len(rows) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


@pytest.mark.parametrize("kind", ["directions", "uneven lengths", "hot groups"])
def test_recall_scores_and_order(spark, kind):
    vectors = generate_vectors(kind)
    df = table(spark, vectors.items())
    rows = sorted(
        find_nearest_neighbours(
            df, df.where("vec_id % 20 = 0"), 10, SMALL_GRAPH_SETTINGS
        ).collect()
    )
    assert compute_recall(rows, vectors, 10) == pytest.approx(rows[0].audited_recall)
    assert rows[0].audited_recall >= 0.95
    assert [row.rank for row in rows] == [*range(1, 11)] * 100
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        assert (
            row.score
            == np.cumsum(np.multiply(vectors[row.query_id], vectors[row.vec_id]))[-1]
        )


def test_search_uses_graph_and_widens_beam_on_low_recall(spark):
    vectors = generate_vectors("directions")
    sparse_settings = replace(SMALL_GRAPH_SETTINGS, degree=2, proposals=4, beam=6)
    df = table(spark, vectors.items())
    index = build_index(df, 5, sparse_settings)
    queries_df = df.where("vec_id % 20 = 0")
    baseline_rows = search(
        index, queries_df, 5, replace(sparse_settings, least_recall=0)
    ).collect()
    assert compute_recall(baseline_rows, vectors, 5) < 0.5
    audited_rows = search(
        index, queries_df, 5, replace(sparse_settings, beam=192)
    ).collect()
    assert compute_recall(audited_rows, vectors, 5) >= 0.95


def test_retries_only_audit_sample_queries(spark, monkeypatch):
    calls, original_ranked = [], neighbours._ranked

    def record_call(tasks_df, count, beam):
        calls.append(
            (beam, {row.id for row in tasks_df.select("id").dropna().collect()})
        )
        return original_ranked(tasks_df, count, beam)

    monkeypatch.setattr(neighbours, "_ranked", record_call)
    vectors = generate_vectors("directions")
    narrow_settings = replace(SMALL_GRAPH_SETTINGS, beam=8, audit_size=50)
    df = table(spark, vectors.items())
    rows = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), 5, narrow_settings
    ).collect()
    *audit_calls, (beam, remaining_ids) = calls
    assert len(audit_calls) > 1 and beam == audit_calls[-1][0] and remaining_ids
    assert all(ids == set(range(0, 2000, 20)) - remaining_ids for _, ids in audit_calls)
    assert compute_recall(rows, vectors, 5) >= 0.9


def test_index_deduplicates_vectors_and_balances_shards(spark):
    index = build_index(
        table(spark, generate_vectors("hot groups").items()), 4, SMALL_GRAPH_SETTINGS
    )
    assert [row.ids for row in index.where("size(ids) > 1").collect()] == [
        [0, 3, 6, 9, 12]
    ]
    sizes = [row["count"] for row in index.groupBy("shard").count().collect()]
    assert (
        sum(sizes) == 2000 - 666 and max(sizes) < 1.1 * SMALL_GRAPH_SETTINGS.shard_size
    )


def test_search_rejects_neighbour_count_above_index_limit(spark):
    duplicates_df = table(spark, [(vec_id, [1.0]) for vec_id in range(9)])
    with pytest.raises(ValueError, match="fewer than 3 neighbours"):
        search(build_index(duplicates_df, 2), duplicates_df, 3)


def test_robust_prune_drops_edge_dominated_by_nearer_neighbour():
    angles = np.radians([0, 10, 12, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    point = np.array([0])
    candidates = np.array([[3, 2, 1]])
    assert search_graph.robust_prune(vectors, point, candidates, 3, 1.2).tolist() == [
        [1, 3, 0]
    ]
    assert search_graph.robust_prune(vectors, point, candidates, 3, 9.0).tolist() == [
        [1, 2, 3]
    ]


def test_handles_edge_case_vectors(spark, either_join):
    valid = {-20: [1, 0], 0: [1, 0], 1: [0, 1], 2: [0, -1], 3: [-1, 0]}
    valid |= {4: [2.0**120, 1], 40: [1, 1]}
    valid |= {
        5: [2.0**-140, 0],
        20: [1, 2, 3],
        21: [3, 2, 1],
        60: [7],
        2**63 - 1: [1, 0],
    }
    invalid = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, -inf]]
    rows = [*valid.items(), *zip(range(100, 300, 20), invalid), (None, [9, 9])]
    df = table(spark, [*rows, (40, [5, 5]), (40, None), (1, [0, 1])])
    result_df = find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), 7).drop(
        "audited_recall"
    )
    expected = plain.top_k_inner_products(valid, [-20, 0, 20, 40, 60], 7)
    assert sorted(result_df.collect()) == list(expected)


def test_empty_tables(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
