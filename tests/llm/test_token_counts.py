import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import token_counts
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.plain_versions import PIECE_MODEL, PIECE_TOKENIZER


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(token_counts.read_merge_ranks(PIECE_MODEL))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([" ", " " * 9, "\n", "the", "ing", "=="])
    )
)
def test_counts_match_reference_tokenizer(counter, parts):
    text = "".join(parts)
    assert counter.count(text) == len(PIECE_TOKENIZER.encode(text))


def test_count_merges_breaks_ties_leftmost_and_skips_stale_pairs():
    assert token_counts.count_merges("abcd", {"ab": 1, "bc": 1, "cd": 2}) == 2
    assert token_counts.count_merges("abcd", {"ab": 2, "bc": 1, "cd": 2}) == 1
    assert token_counts.count_merges("aaaaa", {"aa": 1, "aaaa": 2}) == 3


def test_word_cache_size_is_bounded(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 3)
    text = "each of these words is new to it"
    assert (
        counter.count(text) == len(PIECE_TOKENIZER.encode(text)) and len(counter) <= 3
    )


def test_handles_edge_case_rows(spark):
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (i, len(text.encode()), len(PIECE_TOKENIZER.encode(text))) for i, text in texts
    ]
    assert_same_rows(
        token_counts.count_tokens(documents(spark, EDGE_CASE_ROWS), PIECE_MODEL),
        expected,
    )
