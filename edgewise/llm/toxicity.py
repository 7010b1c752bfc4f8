"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from edgewise.llm.documents import KEY_SQL, KeySet
from edgewise.llm.kernels.convnet import ConvNet, fit, hashed_words
from edgewise.llm.tasks import declared, map_slices, measure_texts, broadcast_per_worker
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.scratch import stage
from edgewise.sources.tables import create_local_df

DEFAULT_THRESHOLD = 0.3

_TEXT = "binary(coalesce(text, '')) AS text"
_THRESHOLD_STEPS = 100
_FEWEST_TO_CALIBRATE = 10
_RESERVED_SHARE, _NEVER_RESERVED = 0.2, 100
# Odd multipliers for hashing four-word shingles.
_SHINGLE_WEIGHTS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, 5, dtype=np.uint64)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3_000,
    bytes_per_class: int = 8 << 20,
    steps: int = 300,
    skip_copies: bool = True,
) -> ConvNet:
    """Train the classifier on the texts whose ``labels`` (``doc_id``, ``toxic``) are 0 or 1.

    Training uses a hash-based sample of whole texts, limited to ``examples_per_class`` texts and
    ``bytes_per_class`` total bytes per class. Beyond the first 100 examples of a class, 20% are
    held out for ``calibrate_thresholds``. With ``skip_copies``, near-duplicates within each class
    of the sample count as one example. A document with conflicting labels counts as toxic.

    If either class has no examples, the model predicts a constant score. That score is below the
    default threshold unless all labels are toxic.
    """
    doc_sizes = docs.selectExpr("doc_id", "octet_length(coalesce(text, '')) AS size")
    labelled = stage(
        doc_sizes.join(_aggregate_labels(labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.sum("size").alias("size"))
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    base_rate = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)

    sampled_rows = []
    for label, total in class_counts.items():
        class_df = labelled.where(f"toxic = {label}")
        holdout_count = int(_RESERVED_SHARE * max(total - _NEVER_RESERVED, 0))
        sampled_rows += _sample_by_hash(
            class_df,
            total,
            min(examples_per_class, total - holdout_count),
            bytes_per_class,
        )
    sampled_labels = create_local_df(docs.sparkSession, sampled_rows, labelled.schema)
    sample = (
        docs.selectExpr("doc_id", _TEXT)
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    hashed_texts = _hash_texts(sample["text"])
    classes = sample["toxic"].to_numpy()
    train_indices = (
        _filter_near_duplicates(hashed_texts, classes)
        if skip_copies
        else list(range(len(hashed_texts)))
    )
    model = fit(
        [hashed_texts[i] for i in train_indices],
        classes[train_indices],
        base_rate,
        steps,
    )
    return replace(
        model, trained_on=np.array([row.doc_id for row in sampled_rows], np.int64)
    )


def score(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``lang`` and ``score`` (0 to 1), without a shuffle.

    The score depends only on the full text; null and empty texts are scored as having no words.
    ``lang`` is passed through for calibration, and is null if the input has no such column.
    """
    get_model = broadcast_per_worker(docs.sparkSession, ConvNet, *vars(model).values())
    passthrough_cols = ("doc_id", "key", "lang")
    input_df = docs.selectExpr(
        "doc_id", f"{KEY_SQL} AS key", _language_sql(docs), _TEXT
    )

    def score_slice(batch: pa.RecordBatch) -> list:
        return [
            *(batch[name] for name in passthrough_cols),
            get_model().scores(_hash_texts(batch["text"])),
        ]

    return map_slices(
        input_df, score_slice, f"{declared(input_df, *passthrough_cols)}, score double"
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, trained_on: Sequence[int] = ()
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 on all held-out labels for each ``lang``.

    Ids in ``trained_on`` are excluded, and the held-out examples are reweighted to preserve the
    class balance. Thresholds are multiples of 0.01, with ties broken by distance from the default.
    Languages with fewer than ten held-out labels in either class are omitted.
    """
    train_ids = create_local_df(scored.sparkSession, zip(trained_on), "doc_id long")
    train_ids = broadcast(train_ids.withColumn("seen", lit(True)))
    histogram = (
        scored.join(
            _aggregate_labels(labels).join(train_ids, "doc_id", "left"), "doc_id"
        )
        .groupBy(
            "lang", expr(f"if(seen, NULL, floor(score * {_THRESHOLD_STEPS})) AS level")
        )
        .agg(expr("count_if(toxic = 1) AS toxic"), expr("count_if(toxic = 0) AS clean"))
    )
    holdout_counts = {
        name: f"sum(if(level IS NULL, 0, {name}))" for name in ("toxic", "clean")
    }
    true_positives, false_positives = (
        f"sum(if(level >= cut, {name}, 0)) * try_divide(sum({name}), {count})"
        for name, count in holdout_counts.items()
    )
    threshold_metrics = (
        histogram.selectExpr(
            "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS cut"
        )
        .groupBy("lang", expr(f"cut / {_THRESHOLD_STEPS} AS threshold"))
        .agg(
            expr(
                f"try_divide(2 * {true_positives}, {true_positives} + {false_positives} + sum(toxic)) AS f1"
            ),
            expr(f"least({', '.join(holdout_counts.values())}) AS fewest"),
        )
        .where(f"fewest >= {_FEWEST_TO_CALIBRATE}")
    )
    ranking_key = f"struct(f1, -abs(threshold - {DEFAULT_THRESHOLD}), threshold)"
    return threshold_metrics.groupBy("lang").agg(
        expr(f"max_by(threshold, {ranking_key}) AS threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Return the output of ``score`` with a per-language ``threshold`` and a ``rejected`` flag.

    A model is trained on the labels unless one is given. Scores at or above the threshold are
    rejected. Null is treated as a separate language, and languages that can't be calibrated use
    the default threshold. Duplicate rows are scored individually.
    """
    model = model or train_classifier(docs, labels)
    scored = stage(score(docs, model))
    return _apply_thresholds(
        scored, calibrate_thresholds(scored, labels, model.trained_on)
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Filter out the rows that ``classify_toxicity`` would reject.

    Each row is classified on its own text, even if ids repeat. Thresholds are calibrated from all
    labelled documents. The corpus is then scored and filtered in one scan, which avoids joining
    predictions back to the texts.
    """
    model = model or train_classifier(docs, labels)
    labelled = KeySet(labels.selectExpr("bigint(doc_id) AS key")).only(docs)
    get_model = broadcast_per_worker(docs.sparkSession, ConvNet, *vars(model).values())
    score_col = measure_texts(
        col("text"), lambda texts: get_model().scores(_hash_texts(texts))
    )
    input_df = docs.selectExpr("struct(*) AS source", _language_sql(docs), _TEXT)
    scored = input_df.select("source", "lang", score_col.alias("score"))
    classified = _apply_thresholds(
        scored, calibrate_thresholds(score(labelled, model), labels, model.trained_on)
    )
    return classified.where("NOT rejected").select("source.*")


def _language_sql(docs: DataFrame) -> str:
    return f"string({'lang' if 'lang' in docs.columns else 'NULL'}) AS lang"


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    threshold_lookup = thresholds.withColumnRenamed("lang", "calibrated")
    threshold_lookup = broadcast_if_small(
        threshold_lookup, "coalesce(octet_length(calibrated), 0)"
    ).rows
    return (
        scored.join(threshold_lookup, expr("lang <=> calibrated"), "left")
        .selectExpr(
            *scored.columns, f"coalesce(threshold, {DEFAULT_THRESHOLD}D) AS threshold"
        )
        .selectExpr("*", "score >= threshold AS rejected")
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_by_hash(
    labelled: DataFrame, total: int, max_rows: int, max_bytes: int
) -> list[Row]:
    """Return the rows with the smallest id hashes, up to ``max_rows`` and ``max_bytes``."""
    # Hashes are uniform, so prefilter to about twice the required number of rows before sorting.
    hash_filter = (
        f"xxhash64(doc_id) / {2**64}D + 0.5 <= {(2 * max_rows + 100) / total}D"
    )
    rows = labelled.where(f"{hash_filter} AND size <= {max_bytes}").orderBy(
        xxhash64("doc_id")
    )
    rows = rows.take(max_rows)
    return rows[: bisect_right(list(accumulate(row.size for row in rows)), max_bytes)]


def _hash_texts(texts: pa.Array) -> list[np.ndarray]:
    return [hashed_words(text.decode(errors="replace")) for text in texts.to_pylist()]


def _filter_near_duplicates(
    hashed_texts: Sequence[np.ndarray], classes: Sequence[int]
) -> list[int]:
    """Return the indices of the examples left after removing near-duplicates within each class.

    An example's signature is its four smallest shingle hashes. The example is kept if at most one
    of them appears in the signatures already kept for its class.

    Near-duplicates of one toxic text would make all of its rare words look toxic. They are kept
    across classes, because a toxic edit of a clean text shows exactly which words matter.
    """
    seen_by_class: tuple[set[int], set[int]] = set(), set()
    unique_indices = []
    for index, (text, label) in enumerate(zip(hashed_texts, classes)):
        shingle_hashes = np.convolve(
            np.append(text[:, 0], np.uint64(0)), _SHINGLE_WEIGHTS
        )
        signature = set(np.unique(shingle_hashes)[:4].tolist())
        if len(signature & seen_by_class[label]) <= 1:
            unique_indices.append(index)
            seen_by_class[label].update(signature)
    return unique_indices
