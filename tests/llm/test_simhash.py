import random
from itertools import combinations

import numpy as np
import pytest

from edgewise.llm import simhash
from edgewise.llm.kernels.forest import UnionFind
from edgewise.llm.kernels.gray_index import GrayIndex, gray_rank
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm import plain_versions
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
)


def generate_clustered_codes(seed, count):
    """Generate distinct, clustered 64-bit codes by flipping 1-3 bits of earlier codes."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    while len(set(codes)) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(codes))


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    ("distance", "fixed"), [(0, 0), (2, 0), (3, 0xFF00FF), (64, 0)]
)
def test_gray_index_finds_each_close_pair_once(distance, fixed):
    codes = generate_clustered_codes(distance, 401)
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(codes), 2)
        if (a ^ b).bit_count() <= distance and not (a ^ b) & fixed
    ]
    batches = GrayIndex(np.array(codes, np.uint64), fixed).close_pairs(distance)
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_case_texts(width):
    for text in [*EDGE_CASE_TEXTS, "a b c d"]:
        signed_fingerprint = simhash.fingerprint((text or "").encode(), width)
        assert signed_fingerprint % 2**64 == plain_versions.simhash(text, width)


def test_union_find_bounds_node_degree_in_large_components():
    union_find = UnionFind(5000)
    union_find.link(np.arange(2, 4000), np.arange(3998))
    parents = union_find.parents()
    components = plain_versions.components(
        range(5000), zip(parents.tolist(), range(5000))
    )
    assert [*components.values()] == [0, 1] * 2000 + [*range(4000, 5000)]
    assert np.bincount(parents).max() < 50


def test_splitting_oversized_buckets_preserves_components(spark):
    codes = dict(enumerate(generate_clustered_codes(1, 400)))
    rows = [(i, code - 2**64 * (code >= 2**63)) for i, code in codes.items()]
    edges_df = simhash.find_spanning_edges(
        create_local_df(spark, rows, "id long, fingerprint long"), 2, 12
    )
    expected = plain_versions.hamming_components(codes, 2)
    assert plain_versions.components(codes, edges_df.collect()) == expected


@pytest.mark.usefixtures("either_join")
def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = prose(30, 3000)
    duplicates = [
        (200, long_text),
        (199, long_text + " more"),
        (201, long_text.replace(" ", "\n")),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *duplicates, (None, long_text)])
    blank_or_duplicate_ids = (-2, -1, 0, 8)
    expected = {
        row for row in EDGE_CASE_ROWS if row[0] not in blank_or_duplicate_ids
    } | {duplicates[1]}
    expected.remove(max(row for row in EDGE_CASE_ROWS if row[0] == 51))
    assert_same_rows(
        assert_columns_preserved(simhash.drop_near_duplicates(docs), docs), expected
    )


def test_shared_doc_id_merges_components(spark):
    rows = [
        (1, prose(1, 50)),
        (2, prose(2, 50)),
        (3, prose(1, 50)),
        (3, prose(2, 50)),
        (4, "x"),
    ]
    result_df = simhash.find_near_duplicates(documents(spark, rows)).drop("fingerprint")
    assert_same_rows(result_df, [(1, 1), (2, 1), (3, 1), (3, 1), (4, 4)])
