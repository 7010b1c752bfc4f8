import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import bpe
from edgewise.llm.kernels.byte_codec import ByteCodec, read_vocabulary
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.plain_versions import BYTE_MODEL, BYTE_TOKENIZER, token_ids

FRAGMENTS = [
    *" \n\t'sa1.é\xa0\u3000",
    "  ",
    " the",
    " a b c",
    "'ll",
    "ing",
    "<|endo",
    "ftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(*read_vocabulary(BYTE_MODEL))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.text(min_size=1, max_size=2), min_size=1
        )
    )
)
def test_splice_matches_reference_for_any_chunk_boundaries(codec, chunks):
    chunks = ["".join(parts) for parts in chunks]
    ids = codec.splice(codec.encode(chunk.encode()) for chunk in chunks)
    assert ids.tolist() == token_ids("".join(chunks))
    assert codec.decode(ids).decode() == "".join(chunks)


def test_encodes_very_long_whitespace_run(codec):
    text = "a" + "\n" * 1_100_000 + " b"
    assert codec.encode(text.encode()).tolist() == token_ids(text)


def test_chunk_boundaries_are_content_defined():
    passage = prose(1, 2000).encode()
    original, shifted = (
        {c[0] for c in bpe.iter_chunks(prefix + passage, 256)}
        for prefix in (b"", b"Lead: ")
    )
    assert len(original) > 20 and len(original - shifted) == 1


@pytest.mark.usefixtures("either_join")
def test_reuses_shared_chunks_without_changing_token_ids(spark):
    shared = prose(10, 400)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"{prose(n, n % 7)}{shared}{prose(-n, 9)}") for n in range(100, 130)),
    ]
    docs = documents(spark, rows)
    encoded = bpe.encode(docs, BYTE_MODEL, chunk_bytes=64, round_trip=True).collect()
    expected = [(doc_id, token_ids(text), text or "") for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.ids, row.decoded) for row in encoded], expected)
    reused = {row.doc_id: row.reused_bytes for row in encoded}
    assert (
        all(reused[n] > 0.7 * len(shared) for n in range(100, 130)) and reused[51] == 0
    )


def test_decode_handles_null_and_invalid_ids(spark):
    rows = [(1, None), (2, []), (None, [15496, None, 50256])]
    rows += [(4, [-1, 99_999, 995]), (4, [127, 64])]
    decoded = bpe.decode(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), BYTE_MODEL
    )
    partial_utf8 = BYTE_TOKENIZER.decode([127, 64])
    expected = [
        (1, ""),
        (2, ""),
        (None, "Hello<|endoftext|>"),
        (4, " world"),
        (4, partial_utf8),
    ]
    assert_same_rows(decoded, expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(BYTE_MODEL.replace("byte_bpe_50k", "word_bpe_49k"))
