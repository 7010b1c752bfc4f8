"""Spelling normalization that maps rare variants to frequent words at edit distance 1.

Two such words differ at only one position of the longer word. Each half of a word is treated as a
zone that may contain the edit, and words are routed to the same shard if they match outside a zone.
Zones are disjoint, so each pair is found exactly once and can be counted without deduplication.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from edgewise.algorithms.hierarchy import find_roots
from edgewise.llm.kernels.bidirectional_index import WordIndex
from edgewise.llm.tasks import map_shards
from edgewise.plans.broadcast import broadcast_if_small
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# ``full`` is the length of the longer word in a pair; the shorter word has one letter fewer in the zone.
_SHARD_KEY_SQL = "xxhash64(full, low, high, left(word, low), right(word, full - high))"
_SPLIT_ZONE_SQL = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high) AS (low, high)"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenize into ``doc_id`` and ``word`` rows, one per maximal run of ``min_length`` or more letters.

    Only A-Z are lowercased. Null texts produce no words, and duplicate rows produce duplicate words.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    lowercased = translate("word", ascii_uppercase, ascii_lowercase)
    # Checking for uppercase letters is much cheaper than translating a word that has none.
    word = when(col("word").rlike("[A-Z]"), lowercased).otherwise(col("word"))
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn("word", word)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    shard_words: int = 50_000,
) -> DataFrame:
    """Map each ``word`` to its canonical spelling, given one input row per occurrence.

    The result has one row per word with at least ``min_length`` code points and a frequency ``n`` of
    at least ``min_count``. ``n_near`` counts the other such words at edit distance 1 (one inserted,
    deleted or substituted code point). ``form`` is the most frequent of those, with ties broken by
    code point order, provided its frequency ``form_n`` is at least ``ratio`` times ``n``; otherwise
    both are null. ``root`` is the word reached by following ``form`` transitively.

    ``shard_words`` sets the approximate size of each index and doesn't affect the result. Null words,
    empty words and other columns are ignored. Empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could circle"
        )
    words = occurrences.select("word").where(length("word") >= max(min_length, 1))
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = stage(word_counts.where(col("n") >= min_count))

    schema = "word string, n_near long, best string, best_n long"
    shard_results = map_shards(
        _assign_zones(vocabulary, shard_words), _search, schema, shard_words
    )
    grouped = union_all([vocabulary, shard_results]).groupBy("word")
    meets_ratio = f"-best.rank >= {ratio} * n"
    word_forms = stage(
        grouped.agg(
            F.max("n").alias("n"),
            expr("coalesce(sum(n_near), 0) AS n_near"),
            expr(
                "min(struct(-best_n AS rank, best)) FILTER (WHERE n_near > 0) AS best"
            ),
        ).selectExpr(
            "word",
            f"if({meets_ratio}, best.best, NULL) AS form",
            "n",
            "n_near",
            f"if({meets_ratio}, -best.rank, NULL) AS form_n",
        )
    )
    return _resolve_root_words(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_zones(vocabulary: DataFrame, shard_words: int) -> DataFrame:
    """Assign each word a ``route`` per zone, as both the longer and the shorter word of a pair.

    Zones with oversized buckets are halved repeatedly. The bucket for a single-letter zone is
    bounded by the size of the alphabet.
    """
    with_lengths = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS full"
    )
    zones = with_lengths.selectExpr("*", "0 AS low", "full AS high")
    finalized = []
    while True:
        halves = zones.selectExpr("word", "n", "full", _SPLIT_ZONE_SQL).where(
            "low < high"
        )
        zones = halves.withColumn("route", expr(_SHARD_KEY_SQL))
        bucket_sizes = zones.where("high - low > 1").groupBy("route").count()
        oversized = broadcast_if_small(
            bucket_sizes.where(col("count") > shard_words).select("route")
        ).rows
        if oversized.isEmpty():
            return union_all([*finalized, zones])
        finalized.append(zones.join(oversized, "route", "left_anti"))
        zones = stage(zones.join(oversized, "route", "left_semi"))


def _search(shard: pa.Table) -> list:
    """Return the neighbour count and most frequent neighbour of each word matched in the shard."""
    _, route_indices, bucket_sizes = np.unique(
        shard["route"].to_numpy(), return_inverse=True, return_counts=True
    )
    shard = shard.filter(bucket_sizes[route_indices] > 1)
    if not len(shard):
        return [[], [], [], []]
    # Sort words so that a lower index means a more preferred form.
    words = shard.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    queries = shard.filter(pc.equal(pc.utf8_length(shard["word"]), shard["full"]))
    word_indices = pc.index_in(
        queries["word"], words["word"].combine_chunks()
    ).to_numpy()

    neighbour_counts = np.zeros(len(words), np.int64)
    best_neighbours = np.full(len(words), len(words))
    index = WordIndex(words["word"].to_pylist())
    for pairs in index.variants(
        word_indices, queries["low"].to_numpy(), queries["high"].to_numpy()
    ):
        for src, dst in (pairs, pairs[::-1]):
            np.add.at(neighbour_counts, src, 1)
            np.minimum.at(best_neighbours, src, dst)
    matched_indices = np.flatnonzero(neighbour_counts)
    forms = words.take(best_neighbours[matched_indices])
    return [
        words["word"].take(matched_indices),
        neighbour_counts[matched_indices],
        forms["word"],
        forms["n"],
    ]


def _resolve_root_words(word_forms: DataFrame) -> DataFrame:
    """Add each word's ``root``, traversing only the small set of words used as a ``form``."""
    variants = word_forms.where("form IS NOT NULL")
    forms = variants.selectExpr("form AS id").distinct()
    parents = forms.join(
        variants.selectExpr("word AS id", "form AS parent"), "id", "left"
    )
    roots = find_roots(parents).selectExpr("id AS form", "root")
    canonical_words = word_forms.where("form IS NULL").withColumn("root", col("word"))
    return canonical_words.unionByName(skew_safe_join(variants, roots, "form"))
