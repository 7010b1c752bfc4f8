"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

import pytest

from edgewise.llm import secret_scans
from edgewise.llm.documents import BitmapFilter, keyed_texts
from edgewise.llm.secret_scans import RULES, SecretRule, find_secrets, redact_secrets
from edgewise.llm.trigrams import build_trigram_query
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.session import scoped_settings
from tests.helpers import assert_same_rows, collect_operator_row_counts, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
)
from tests.llm.plain_versions import GENERIC_SECRETS, secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SECRETS_BY_FORMAT = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 9] * 3),
    "url_password": "://nobody:madeup@",
    "private_key": "-----BEGIN PRIVATE KEY-----\nmadeup\n-----END PRIVATE KEY-----",
}


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "&" else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", "(aki & kia)"),
        ("abc|(?i:XYZ)", "((abc) | (xyz))"),
        ("abc.*def", "((abc) & (def))"),
        ("ab[cd]", "((abc) | (abd))"),
        ("a{5}", "(aaa)"),
        ("[0-9a-f]{24,}", None),
        ("abc|d", None),
        ("(abc)*x", None),
    ],
)
def test_trigram_queries(pattern, expected):
    query = build_trigram_query(pattern)
    assert (query and query.render(str)) == expected


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    atoms = [
        *"abAb",
        "ab",
        "aab",
        "[ab]",
        "[^a]",
        ".",
        "(ab|ba)",
        "(a|bbb|)",
        "(?:a(?!b))",
        "é",
    ]
    for _ in range(400):
        quantifiers = rng.choices(
            ["", "", "", "?", "*", "+", "{2}", "{1,2}?"], k=rng.randint(1, 5)
        )
        pattern = "".join(rng.choice(atoms) + quantifier for quantifier in quantifiers)
        if query := build_trigram_query(pattern):
            texts = ("".join(rng.choices("aabbAé", k=12)) for _ in range(60))
            matches = filter(None, (re.search(pattern, text) for text in texts))
            assert all(matches_query(query, match[0]) for match in matches), pattern


def test_postings_are_intersected_per_document(spark):
    rows = [
        *enumerate(["aki", "kia", "AKIA", "kia aki"]),
        (64, "x" * 65_534 + "akia"),
        (200, ""),
    ]
    query = build_trigram_query("AKIA")
    index = secret_scans.build_trigram_index(
        keyed_texts(documents(spark, rows)), query.trigrams()
    )
    assert_native_plan(index)
    assert_same_rows(
        secret_scans.candidates(index, {"access": query}), [(0, 0b1100), (1, 1)]
    )


@pytest.mark.usefixtures("either_join")
def test_text_is_not_shuffled_regardless_of_candidate_count(spark):
    rows = [(1000 * n, FAKE_ACCESS_KEY if n % 2 else "nothing") for n in range(-20, 20)]
    result_df = secret_scans.find_secrets(
        documents(spark, rows), secret_scans.GENERIC_RULES[1:2]
    )
    assert "hashpartitioning" not in physical_plan(result_df)
    key_spans = [("access", 0, len(FAKE_ACCESS_KEY))]
    assert_same_rows(
        result_df,
        [
            (doc_id, key_spans if text == FAKE_ACCESS_KEY else [])
            for doc_id, text in rows
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_spans_match_reference_search(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        "abc",
        "0f" * 6,
    ]
    fragments += [" ", "😀", FAKE_ACCESS_KEY]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(100, 300)]
    rows += [
        (None, "token=token = abcdefgh"),
        (7, "secret=abcdef " * 700),
        (8, FAKE_ACCESS_KEY[:-1]),
    ]
    rows += [*EDGE_CASE_ROWS, (9, " ".join(SECRETS_BY_FORMAT.values()))]
    patterns = GENERIC_SECRETS | {
        r.kind: (r.pattern, 0, 0) for r in RULES if r.kind in SECRETS_BY_FORMAT
    }
    result_df = find_secrets(documents(spark, rows))
    assert_native_plan(result_df)
    assert_same_rows(
        result_df, [(doc_id, secrets(text, patterns)) for doc_id, text in rows]
    )
    assert [kind for kind, _, _ in secrets(rows[-1][1], patterns)] == list(
        SECRETS_BY_FORMAT
    )


def test_large_corpus_uses_index_and_is_scanned_once_in_batches(
    spark, monkeypatch, tmp_path
):
    bitmap_filters, batch_dfs = [], []
    monkeypatch.setattr(
        secret_scans, "keyed_texts", lambda df: batch_dfs.append(df) or keyed_texts(df)
    )
    monkeypatch.setattr(
        BitmapFilter,
        "serves",
        lambda *args, original=BitmapFilter.serves: bitmap_filters.append(args[0])
        or original(*args),
    )
    text_expr = f"if(hash(id) % 4 = 0, '{FAKE_ACCESS_KEY}', 'nothing') AS text"
    spark.range(0, 1920, 1, 30).selectExpr("id AS doc_id", text_expr).write.parquet(
        f"{tmp_path}/docs"
    )
    settings = {BROADCAST_BYTES_SETTING: 240, "spark.sql.adaptive.enabled": "false"}
    with scoped_settings(spark, settings):
        docs = spark.read.parquet(f"{tmp_path}/docs").select("doc_id", "text")
        result_df = find_secrets(docs, secret_scans.GENERIC_RULES[1:2]).where(
            "size(secrets) = 1"
        )
        assert (
            sum(
                dict(collect_operator_row_counts(df))["Scan parquet"]
                for df in batch_dfs
            )
            == 1920
        )
    assert_same_rows(
        result_df.select("doc_id"),
        docs.where(docs.text == FAKE_ACCESS_KEY).drop("text").collect(),
    )
    assert (
        len(bitmap_filters) == 3 and max(bitmap.fill for bitmap in bitmap_filters) < 0.5
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret_rows = [
        (100, f"😀 token={'0f' * 20} é {FAKE_ACCESS_KEY}\ufeff."),
        (None, FAKE_ACCESS_KEY),
    ]
    secret_rows += [(101, "a" * 24 + FAKE_ACCESS_KEY)]
    docs = documents(spark, EDGE_CASE_ROWS + secret_rows)
    expected = [(100, "😀 # é #\ufeff."), (None, "#"), (101, "#")]
    redacted_df = redact_secrets(docs, placeholder="#")
    assert_same_rows(
        assert_columns_preserved(redacted_df, docs), EDGE_CASE_ROWS + expected
    )


def test_custom_rules(spark):
    result_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert_same_rows(result_df, [(1, [("pin", 4, 8)])])
    with pytest.raises(ValueError, match="empty text"):
        SecretRule("anything", "a*")
