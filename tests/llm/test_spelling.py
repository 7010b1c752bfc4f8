"""Tests for spelling variant grouping against a brute-force reference, using synthetic words."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import spelling
from edgewise.llm.kernels.bidirectional_index import WordIndex
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm import plain_versions as plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def make_occurrences_df(spark, words):
    df = create_local_df(spark, [(word,) for word in words], "word string")
    return df.selectExpr("*", "'own' AS n", "'own' AS form", "'own' AS route")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abé\U0001f600", min_size=1, max_size=5), min_size=1, unique=True)
)
def test_word_index_finds_each_variant_once(words):
    midpoints = [len(word) // 2 for word in words]
    half_zones = [
        z
        for i, m in enumerate(midpoints)
        for z in ((i, 0, m), (i, m, len(words[i])))
        if z[2]
    ]
    char_zones = [
        (i, pos, pos + 1) for i, word in enumerate(words) for pos in range(len(word))
    ]
    expected = [
        (i, j)
        for i, a in enumerate(words)
        for j, b in enumerate(words)
        if len(a) >= len(b)
        and plain.is_one_edit_apart(a, b)
        and (len(a) > len(b) or a < b)
    ]
    for zones in (half_zones, char_zones):
        batches = WordIndex(words).variants(*np.array(zones).T)
        assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_group_variants_breaks_ties_and_resolves_canonical_forms(spark):
    counts = {"spelling": 125, "speling": 25, "spelin": 5, "spelinz": 6, "spellin": 4}
    counts |= {
        "colour": 5,
        "colouz": 25,
        "coloué": 25,
        "lonely": 5,
        "short": 99,
        "shorts": 5,
    }
    grouped_df = spelling.group_variants(
        make_occurrences_df(spark, [None, "", *Counter(counts).elements()])
    )
    assert sorted(grouped_df.collect()) == [
        ("colour", "colouz", "colouz", 5, 2, 25),
        ("colouz", None, "colouz", 25, 2, None),
        ("coloué", None, "coloué", 25, 2, None),
        ("lonely", None, "lonely", 5, 0, None),
        ("shorts", None, "shorts", 5, 0, None),
        ("spelin", "speling", "spelling", 5, 2, 25),
        ("speling", "spelling", "spelling", 25, 3, 125),
        ("spelinz", None, "spelinz", 6, 2, None),
        ("spelling", None, "spelling", 125, 1, None),
    ]


@pytest.mark.parametrize("shard_words", [50_000, 40])
def test_handles_dense_vocabulary_with_shared_prefix(spark, shard_words):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abç", k=rng.randint(1, 6))) for _ in range(600)]
    vocabulary = [
        *stems,
        *("commonhalf" + stem for stem in stems[:300]),
        "x" * 900,
        "x" * 901,
    ]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 9, 40]))]
    grouped_df = spelling.group_variants(
        make_occurrences_df(spark, words), 1, 1, 3, shard_words
    )
    assert_same_rows(grouped_df, plain.spelling_groups(words, 1, 1, 3))


def test_rows_per_routing_key_do_not_exceed_shard_size(spark):
    words = [(f"commonhalf{i:04d}", 1) for i in range(3000)]
    zones_df = spelling._assign_zones(
        create_local_df(spark, words, "word string, n long"), shard_words=50
    )
    assert zones_df.groupBy("route").count().agg({"count": "max"}).first()[0] <= 50


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "ÉCOLES Écoles écoles a×b÷cd naïvetéĀnaïveté it's-hyphened " * 5),
    ]
    words = [word for _, text in rows for word in plain.extract_latin_words(text)]
    words_df = spelling.extract_words(documents(spark, rows))
    assert Counter(row.word for row in words_df.collect()) == Counter(words)
    assert_same_rows(spelling.group_variants(words_df), plain.spelling_groups(words))


def test_empty_table(spark):
    assert (
        spelling.group_variants(spelling.extract_words(documents(spark, []))).collect()
        == []
    )


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        spelling.group_variants(make_occurrences_df(spark, []), ratio=1)
