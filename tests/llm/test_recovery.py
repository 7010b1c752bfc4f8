"""Tests that operators stay correct when shuffle output is lost, as after an executor failure."""

import pytest

from edgewise.llm import bpe
from edgewise.llm.substrings import remove_duplicate_substrings
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, prose
from tests.llm.plain_versions import BYTE_MODEL, token_ids, remove_duplicate_spans
from tests.test_recovery import repeated_losses

ROWS = [(n, f"{prose(n, 30)} {prose(n % 7, 200)}") for n in range(300)]


@pytest.fixture
def docs(spark):
    with repeated_losses(spark, pause=0.8):
        yield documents(spark, ROWS)


def test_substring_dedup_recovers_from_shuffle_loss(docs):
    assert_same_rows(
        remove_duplicate_substrings(docs).drop("removed"),
        remove_duplicate_spans(ROWS, 20),
    )


def test_bpe_encoding_recovers_from_shuffle_loss(docs):
    encoded_df = bpe.encode(docs, BYTE_MODEL, chunk_bytes=64).drop("reused_bytes")
    assert_same_rows(encoded_df, [(doc_id, token_ids(text)) for doc_id, text in ROWS])
