"""Test the result quality of models and heuristics. These tests need the larger sample."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from edgewise import Folder, Store
from tests.brute_force import ReferenceData, get_finite_ratings
from tests.helpers import assert_same_rows, read_json_lines
from tests.verify import JOBS, run_and_verify


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


def predictions_and_report(spark, job_name, input_dir, output_dir):
    rows = JOBS[job_name](spark, input_dir, output_dir).collect()
    return rows, read_json_lines(Store(spark, output_dir), "quality")[0]


def test_account_type_classifier_meets_accuracy_threshold(spark, sample, tmp_path):
    rows, report = predictions_and_report(
        spark, "classify_account_type", sample, tmp_path
    )
    is_correct = [
        row.actual_type == row.predicted_type for row in rows if row.actual_type
    ]
    assert report == {
        "held_out": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }
    assert np.mean(is_correct) >= 0.55


def test_link_prediction_meets_auc_threshold(spark, sample, tmp_path):
    rows, report = predictions_and_report(spark, "predict_links", sample, tmp_path)
    negatives = sorted(row.score for row in rows if not row.linked_later)
    positives = [row.score for row in rows if row.linked_later]
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score in positives
    ]
    auc = np.mean(ranks) / len(negatives)
    assert auc >= 0.62 and report["auc"] == pytest.approx(auc, abs=0.005)


def test_rating_prediction_outperforms_mean_baseline(spark, sample, tmp_path):
    rows, report = predictions_and_report(
        spark, "predict_movie_rating", sample, tmp_path
    )
    actual, predicted = np.array(
        [row[1:] for row in rows if row.actual_rating is not None]
    ).T
    train_mean = np.mean(
        [
            rating
            for key, rating in get_finite_ratings(ReferenceData(sample)).items()
            if key % 5
        ]
    )
    assert report["rmse"] == pytest.approx(np.sqrt(np.mean((actual - predicted) ** 2)))
    assert report["rmse"] <= 0.85 * np.sqrt(np.mean((actual - train_mean) ** 2))


def test_neighbour_embeddings_are_more_similar_than_random_pairs(spark, sample):
    embeddings = dict(run_and_verify(spark, "vertex_embeddings", sample))
    pairs = [
        (a, b)
        for a, neighbours in ReferenceData(sample).neighbours.items()
        for b in neighbours
    ]
    random_ids = np.random.default_rng(0).choice(sorted(embeddings), len(pairs))
    a, b, c = (
        np.array([embeddings[key] for key in keys])
        for keys in (*zip(*pairs), random_ids)
    )
    assert np.mean((a * b).sum(axis=1) > (a * c).sum(axis=1)) >= 0.75


def test_communities_have_high_modularity(spark, sample):
    assert run_and_verify(spark, "modularity_communities", sample)[0].modularity >= 0.40


@pytest.mark.parametrize("name", ["sample_neighbours", "random_walks", "approx_reach"])
def test_samples_are_uniform_and_estimates_within_tolerance(spark, sample, name):
    assert len(run_and_verify(spark, name, sample)) >= 5000


@pytest.mark.parametrize(
    ("name", "table", "target", "scrambled"),
    [
        (
            "classify_account_type",
            "people",
            "account_type",
            "if(person_id % 5 = 0, 'x', {})",
        ),
        ("predict_movie_rating", "movies", "rating", "if(movie_id % 5 = 0, 99D, {})"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, name, table, target, scrambled
):
    def collect_predictions(target_expr):
        modified_df = tables[table].withColumn(target, expr(target_expr))
        result = JOBS[name](spark, tables.replacing(**{table: modified_df}))
        return result.drop(result.columns[1]).collect()

    tables = Folder(spark, str(odd_dir))
    assert_same_rows(
        collect_predictions(scrambled.format(target)), collect_predictions(target)
    )
    untrained_predictions = collect_predictions(scrambled.format("NULL"))
    assert len(untrained_predictions) == tables[table].count()
    assert {value for row in untrained_predictions for value in row[1:]} == {None}
