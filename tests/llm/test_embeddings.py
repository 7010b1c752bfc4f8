import numpy as np
import pytest

from edgewise.llm import embeddings
from edgewise.llm.embeddings import IndexSettings, find_near_duplicate_vectors
from edgewise.llm.jobs import embedding_components
from edgewise.llm.kernels import clusters, proximity_graph
from edgewise.sources.tables import Tables, create_local_df
from tests.helpers import assert_same_rows
from tests.llm.plain_versions import cosine_links


def generate_near_duplicate_vectors(seed, n_unrelated, group_sizes, noise=0.1, dim=64):
    """Return unrelated random unit vectors followed by near-duplicate groups of the given sizes."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(group_sizes), dim)), group_sizes, axis=0)
    near_duplicates = centres + noise * rng.normal(size=centres.shape)
    return clusters.normalize_rows(
        np.vstack([rng.normal(size=(n_unrelated, dim)), near_duplicates])
    )


def table(spark, rows):
    vectors = create_local_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    return vectors.selectExpr(
        "*", *(f"'own' AS {n}" for n in ("id", "n_links", "cell", "point"))
    )


def test_robust_prune_drops_candidate_occluded_by_selected_neighbour():
    angles = np.radians([0, 10, 12, -40])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    pruned = proximity_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, -1, 2, 1]]), 3
    )
    assert pruned.tolist() == [[1, 3, -1]]


@pytest.mark.parametrize("groups", [[2] * 200, [5] * 40 + [30], [600]], ids=max)
def test_single_graph_range_search_has_high_recall(groups):
    vectors = generate_near_duplicate_vectors(0, 1200, groups).astype(np.float32)
    settings = IndexSettings()
    graph = proximity_graph.build(vectors, settings.degree, settings.beam)
    matches = proximity_graph.range_search(
        vectors, graph, vectors, 0.95, settings.beam, True
    )
    true_pairs = np.triu(vectors @ vectors.T >= 0.98, 1)
    assert (matches | matches.T)[true_pairs].mean() >= 0.98


def test_codebooks_stay_small_for_millions_of_cells():
    vectors = generate_near_duplicate_vectors(1, 0, [2] * 500, noise=0.03)
    codebooks = clusters.fit_codebooks(vectors, shares=1e6, overlap=2)
    cells = clusters.find_nearest_cells(vectors, codebooks, overlap=2)
    assert sum(map(len, codebooks)) <= 3 * 256 and cells.shape == (1000, 8)
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(cells[::2], cells[1::2])])
        >= 0.95
    )


def test_anisotropic_vectors_do_not_skew_cell_sizes():
    vectors = clusters.normalize_rows(
        generate_near_duplicate_vectors(4, 4000, [2]) + 0.4
    )
    cells = clusters.find_nearest_cells(
        vectors, clusters.fit_codebooks(vectors, 20, overlap=2), 2
    )
    assert np.bincount(cells.ravel()).max() < 2 * len(vectors) / 20


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    vectors = generate_near_duplicate_vectors(2, 500, [2] * 60 + [300], noise=0.13)
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    rows += [(2000 + n, *rows[-1][1:]) for n in range(200)]
    result = sorted(
        find_near_duplicate_vectors(
            table(spark, rows), 0.98, IndexSettings(200)
        ).collect()
    )
    expected = cosine_links(rows, 0.98)
    component_ids = {vec_id: component_id for vec_id, _, component_id in expected}
    assert all(
        row.n_links <= links
        for row, (_, links, _) in zip(result, expected, strict=True)
    )
    assert all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in result
    )
    assert (
        np.mean(
            [
                tuple(row[:3]) == expected_row
                for row, expected_row in zip(result, expected)
            ]
        )
        >= 0.99
    )
    assert result[0].audited_recall >= 0.99


def test_falls_back_to_exact_search_when_recall_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_ATTEMPTS", 1)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            generate_near_duplicate_vectors(3, 0, [2] * 150, 0.05)
        )
    ]
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(
            table(spark, rows), 0.98, IndexSettings(128, 1, 2)
        )
    assert_same_rows(result, [(*row, 1.0, 300) for row in cosine_links(rows, 0.98)])


def test_audit_detects_missed_links_when_duplicates_are_rare(spark, monkeypatch):
    empty_links = create_local_df(spark, [], "id long, links long, parent long")
    monkeypatch.setattr(embeddings, "_ATTEMPTS", 1)
    monkeypatch.setattr(embeddings, "_search", lambda *_: empty_links)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            generate_near_duplicate_vectors(5, 1500, [2] * 2, 0.05)
        )
    ]
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(
            table(spark, rows), 0.98, IndexSettings(audit_size=16)
        )
    assert_same_rows(result, [(*row, 1.0, 4) for row in cosine_links(rows, 0.98)])


@pytest.mark.parametrize("count", [25_000, 100_000])
def test_audit_sample_size_is_independent_of_table_size_without_links(
    spark, monkeypatch, count
):
    sample_sizes = []
    original_true_links = embeddings._true_links

    def spy_true_links(points, sample, threshold):
        sample_sizes.append(len(sample))
        return original_true_links(points, sample, threshold)

    monkeypatch.setattr(embeddings, "_true_links", spy_true_links)
    embedding_expr = "transform(sequence(1, 48), n -> float(hash(id, n))) AS embedding"
    points = spark.range(count).selectExpr(
        "id", "0L AS space", "1L AS copies", embedding_expr
    )
    assert embeddings._audit_recall(points, 0.98, IndexSettings())[1] == 0
    assert sample_sizes == [IndexSettings().audit_size]


def test_job_finds_injected_near_duplicates(spark):
    vectors = generate_near_duplicate_vectors(7, 3000, [2] * 20 + [6], noise=0.08)
    rows = [(n, vector.tolist(), int(n % 9 == 0)) for n, vector in enumerate(vectors)]
    result = embedding_components(
        spark, Tables(spark, {"embeddings": table(spark, rows)})
    )
    expected = [(*row, row[0] == row[2], 1.0) for row in cosine_links(rows, 0.98)]
    assert_same_rows(result.drop("audited_vectors"), expected)


def test_audit_stops_after_sampling_enough_linked_vectors(spark):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            generate_near_duplicate_vectors(6, 200, [2] * 50, 0.05)
        )
    ]
    settings = IndexSettings(audit_size=8, least_audited=10)
    result = find_near_duplicate_vectors(table(spark, rows), 0.98, settings).first()
    assert 10 <= result.audited_vectors < 100 and result.audited_recall == 1.0


def test_recall_is_null_without_links(spark):
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(np.eye(8))]
    result = find_near_duplicate_vectors(
        table(spark, rows), 0.98, IndexSettings(audit_size=8)
    ).first()
    assert result.audited_recall is None and result.audited_vectors == 0


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ] * 2
    isolated = [
        *((n, v, 1) for n, v in enumerate(invalid, 10)),
        (30, [1.0, 0.0, 0.0], 1),
    ]
    isolated += [
        (n, [1.0, 0.0], label)
        for n, label in [(31, None), (32, None), (33, 2), (None, 1)]
    ]
    chain = [
        (-5, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [3e38, 4e37], 1),
        (4, [1e-30, 3e-31], 1),
    ]
    result = find_near_duplicate_vectors(table(spark, [*isolated, *chain, chain[-1]]))
    result = result.drop("audited_recall", "audited_vectors")
    linked = [(-5, 2, -5), (2, 2, -5), (3, 3, -5), (4, 1, -5), (4, 1, -5)]
    assert_same_rows(result, [*((row[0], 0, row[0]) for row in isolated), *linked])
