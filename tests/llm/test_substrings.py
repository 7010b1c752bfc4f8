import random

import numpy as np
import pytest

from edgewise.llm.kernels.fm_index import FmIndex, WaveletTree
from edgewise.llm.substrings import remove_duplicate_substrings
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.plain_versions import remove_duplicate_spans


def test_wavelet_ranks():
    symbols = np.random.default_rng(0).integers(0, 11, 192)
    query_symbols, positions = np.divmod(np.arange(11 * 193), 193)
    expected = [
        (symbols[:pos] == symbol).sum() for symbol, pos in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 11).rank(query_symbols, positions).tolist() == expected


@pytest.mark.parametrize("depth", [1, 2, 5, 20])
def test_matching_statistics_for_unindexed_text(depth):
    rng = np.random.default_rng(depth)
    text = np.append(rng.integers(0, 4, 500), 0)
    query = rng.integers(1, 4, 200)
    text_str, query_str = ("".join(map(str, symbols)) for symbols in (text, query))
    expected = [
        max(
            n
            for n in range(min(end, depth) + 1)
            if query_str[end - n : end] in text_str
        )
        for end in range(201)
    ]
    lengths, _ = FmIndex(text, depth).matching_statistics(query, np.arange(201))
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_passages"), [(1, 100), (7, 100), (20, 20_000)]
)
def test_removes_overlapping_duplicate_substrings(spark, window, shard_passages):
    rng, rows = random.Random(window), [(0, "a b")]
    for doc_id in range(1, 80):
        source_words = rng.choice(rows)[1].split()
        start = rng.randrange(len(source_words))
        words = [
            *rng.choices("ab", k=rng.randint(1, 30)),
            *source_words[start : start + 45],
            "c",
        ]
        rows.append((doc_id, " ".join(words)))
    result_df = remove_duplicate_substrings(
        documents(spark, rows[::-1]), window, shard_passages
    )
    assert_same_rows(result_df.drop("removed"), remove_duplicate_spans(rows, window))


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows_and_window_boundary(spark):
    passage = prose(20, 60).split()
    boundary_rows = [
        (100 + n, f"lead{n} {' '.join(passage[:n])}\ttail{n}") for n in (19, 20, 21)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (99, " ".join(passage)),
        *boundary_rows,
        (None, "\n".join(passage)),
    ]
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    expected = dict(zip(distinct_rows, remove_duplicate_spans(distinct_rows, 20)))
    result = remove_duplicate_substrings(
        documents(spark, rows), shard_passages=400
    ).collect()
    assert_same_rows([(*row[:3], row.text) for row in result], map(expected.get, rows))
    removed = {row.doc_id: row.removed for row in result}
    assert (removed[119], removed[120], removed[121]) == ([], [(1, 21)], [(1, 22)])
