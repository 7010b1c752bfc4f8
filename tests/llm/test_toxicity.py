"""Tests for toxicity filtering. The insults used here are made-up words."""

import random

import numpy as np
import pytest

from edgewise.llm import toxicity
from edgewise.llm.kernels import convnet
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, prose

INSULTS = ["grobnik", "Fwibber", "zlorp"]


def generate_text_with_phrases(seed, phrases):
    rng = random.Random(seed)
    words = prose(seed, 40).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def example(n):
    return generate_text_with_phrases(
        n, random.Random(n).choices(INSULTS, k=2) if n % 5 == 0 else []
    )


def make_labels_df(spark, rows):
    labels_df = create_local_df(spark, rows, "doc_id long, toxic int")
    return labels_df.selectExpr("*", "1 AS text", "2 AS size")


def test_conv_filters_learn_word_order():
    texts = [
        generate_text_with_phrases(n, ["get lost" if n % 2 else "lost get"])
        for n in range(2200)
    ]
    hashed = list(map(convnet.hashed_words, texts))
    labels = np.arange(2200) % 2
    model = convnet.fit(hashed[:2000], labels[:2000], base_rate=0.5, steps=300)
    assert np.mean((model.scores(hashed[2000:]) >= 0.5) == labels[2000:]) >= 0.95


def test_gradients_match_finite_differences():
    hashed = [convnet.hashed_words(example(n)) for n in range(20)]
    labels = (np.arange(20) % 5 == 0) ^ (np.arange(20) < 3)
    model = convnet.fit(hashed, labels, base_rate=0.2, steps=2)
    parameters = [*vars(model).values()]
    model = convnet.ConvNet(
        *parameters[:2], *(values.astype(float) for values in parameters[2:])
    )
    gradients, embedding_indices, embedding_grads = model.gradients(
        hashed, labels, np.ones(20)
    )
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], embedding_indices, embedding_grads)

    def compute_loss():
        return -np.mean(np.log(np.abs(1 - labels - model.scores(hashed))))

    for name, gradient in gradients.items():
        loss_before = compute_loss()
        getattr(model, name)[:] += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            np.sum(gradient**2), rel=0.02
        )


def test_scores_are_independent_of_batching(monkeypatch):
    hashed = [
        convnet.hashed_words(text)
        for text in [*map(example, range(50)), "zlorp", "", "ka"]
    ]
    model = convnet.fit(hashed[:50], np.arange(50) % 5 == 0, base_rate=0.2, steps=20)
    unbatched_scores = [model.scores([text])[0] for text in hashed]
    monkeypatch.setattr(convnet, "_PLACES_AT_ONCE", 7)
    assert model.scores(hashed) == pytest.approx(unbatched_scores, rel=1e-4)


def test_drops_unlabelled_toxic_documents_and_keeps_edge_cases(spark):
    rows = [(n, example(n)) for n in range(100, 700)]
    extra_toxic_rows = [
        (None, example(5)),
        (900, f"{prose(9, 20_000)} “ZLORP”, grobnik!"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 500)] * 2
    labels += [(None, 1), (501, None), (9999, 1)]
    docs_df = documents(spark, [*rows, *extra_toxic_rows, *EDGE_CASE_ROWS])
    filtered_df = toxicity.drop_toxic(docs_df, make_labels_df(spark, labels))
    clean_rows = [row for row in rows if row[0] % 5]
    assert_same_rows(
        assert_columns_preserved(filtered_df, docs_df), clean_rows + EDGE_CASE_ROWS
    )


def test_filtering_scores_each_text_once_without_shuffle(spark):
    hashed = [convnet.hashed_words(example(n)) for n in range(400)]
    model = convnet.fit(hashed, np.arange(400) % 5 == 0, base_rate=0.2, steps=300)
    docs_df = documents(spark, [(1, example(500)), (1, example(501))])
    filtered_df = toxicity.drop_toxic(docs_df, make_labels_df(spark, []), model)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan
    assert assert_columns_preserved(filtered_df, docs_df) == [(1, example(501))]


def test_scores_match_reference_forward_pass():
    hashed = [
        convnet.hashed_words(text)
        for text in [*map(example, range(40)), "zlorp", "", "ka"]
    ]
    model = convnet.fit(hashed[:30], np.arange(30) % 5 == 0, base_rate=0.2, steps=20)
    embeddings = dict(zip(model.owners.tolist(), model.embeddings))
    max_width = max(convnet.WIDTHS)
    zeros = np.zeros(convnet.DIMENSIONS)

    def compute_reference_score(text):
        vectors = [
            sum(embeddings.get(code, zeros) for code in word) for word in text.tolist()
        ]
        padded = [zeros] * (max_width - 1) + vectors + [zeros] * (max_width - 1)
        logit = model.bias[0]
        for filter_idx, kernel in enumerate(model.filters):
            width = convnet.WIDTHS[filter_idx // convnet.FILTERS_PER_WIDTH]
            positions = range(len(vectors) + max_width - 1)
            responses = [
                sum(kernel[n] @ padded[pos + n] for n in range(width))
                for pos in positions
            ]
            for weights, pooled in zip(model.weights, sorted(responses, reverse=True)):
                logit += weights[filter_idx] * max(
                    pooled + model.filter_biases[filter_idx], 0
                )
        return 1 / (1 + np.exp(-logit))

    assert model.scores(hashed) == pytest.approx(
        list(map(compute_reference_score, hashed)), rel=1e-4
    )


@pytest.fixture
def fitted_on(monkeypatch):
    """Capture the sorted training labels passed to the most recent ``fit`` call."""
    training_labels = []

    def fit_spy(texts, labels, base_rate, steps):
        training_labels[:] = sorted(labels.tolist())
        return convnet.fit(texts, labels, base_rate, 0)

    monkeypatch.setattr(toxicity, "fit", fit_spy)
    return training_labels


def test_training_sample_respects_row_and_byte_limits(spark, fitted_on):
    docs_df = documents(
        spark, [(n, f"{prose(n, 9):{100 if n % 2 else 500}}") for n in range(100)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    toxicity.train_classifier(
        docs_df, labels_df, examples_per_class=7, bytes_per_class=1600
    )
    assert fitted_on == [0] * 3 + [1] * 7


@pytest.mark.parametrize(("skip_copies", "each"), [(True, 1), (False, 3)])
def test_deduplicates_within_each_class_only_when_enabled(
    spark, fitted_on, skip_copies, each
):
    docs_df = documents(
        spark, [(n, prose(1, 200) + " zlorp" * (n % 2)) for n in range(6)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(6)])
    toxicity.train_classifier(docs_df, labels_df, skip_copies=skip_copies)
    assert fitted_on == [0] * each + [1] * each


def test_calibrates_thresholds_on_held_out_rows_only(spark):
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    docs_df = documents(spark, [(n, prose(n, 9)) for n in range(400)])
    train_ids = set(
        toxicity.train_classifier(docs_df, labels_df, steps=0).trained_on.tolist()
    )
    assert len(train_ids) == 2 * 180
    # Training rows make up 90% of the data and would lower the threshold if included.
    scores = [
        (n, "xx", (0.1 if n in train_ids else 0.705) + n % 2 / 10) for n in range(400)
    ]
    scored_df = create_local_df(spark, scores, "doc_id long, lang string, score double")
    assert_same_rows(
        toxicity.calibrate_thresholds(scored_df, labels_df, sorted(train_ids)),
        [("xx", 0.71)],
    )


def test_rejects_nothing_without_toxic_examples(spark):
    classified_df = toxicity.classify_toxicity(
        documents(spark, EDGE_CASE_ROWS).drop("lang"), make_labels_df(spark, [(1, 0)])
    )
    rows = classified_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < r.score < 0.3 and not r.rejected for r in rows
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "high": (0.555, 0.9),
        None: (0.015, 0.105),
        "wide": (0.1, 0.9),
        "rare": (0.7, 0.9),
    }
    cases = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ]
    rows = list(enumerate(cases[:6] * 10 + cases[6:]))
    scored_rows = [(n, *case[:2]) for n, case in rows]
    thresholds_df = toxicity.calibrate_thresholds(
        create_local_df(spark, scored_rows, "doc_id long, lang string, score double"),
        make_labels_df(spark, [(n, case[2]) for n, case in rows]),
    )
    assert_same_rows(thresholds_df, [("high", 0.56), (None, 0.1), ("wide", 0.3)])
