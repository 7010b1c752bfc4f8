import pytest

from edgewise.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    prose,
)
from tests.llm.plain_versions import contamination

# Synthetic benchmark items.
QUESTION = "What is the sum of 2 and 3, if both are whole numbers?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, QUESTION)] * 2,
    (2, "Éa b"),
    (3, "two"),
    (4, "?!"),
    (5, None),
]
BENCHMARK_ITEMS += [
    (None, "again again"),
    (6, " ".join(prose(0, 30_000).split()[-12:])),
    (7, "two words"),
]
CONTAMINATED_DOCS = [
    (100, f"Lead in. {QUESTION.upper()} Tail."),
    (100, "what is the sum of 2 and 3 if"),
    (101, "two_words ÉA-B éa b"),
    (101, "two_words ÉA-B éa b"),
    (None, QUESTION.replace(" ", "\n")),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


@pytest.mark.usefixtures("either_join")
def test_contamination_matches_reference(spark):
    result = find_contamination(
        documents(spark, EDGE_CASE_ROWS + CONTAMINATED_DOCS), benchmark(spark)
    )
    assert_native_plan(result)
    assert_same_rows(
        result.drop("hits"),
        contamination(EDGE_CASE_ROWS + CONTAMINATED_DOCS, BENCHMARK_ITEMS),
    )


def test_empty_benchmark_finds_no_contamination(spark):
    result = find_contamination(
        documents(spark, CONTAMINATED_DOCS), benchmark(spark, [])
    )
    assert_same_rows(result.drop("hits"), contamination(CONTAMINATED_DOCS, []))


def test_drops_all_rows_with_a_contaminated_doc_id(spark):
    docs = documents(spark, EDGE_CASE_ROWS + CONTAMINATED_DOCS)
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS[:1]))
    assert_same_rows(
        assert_columns_preserved(clean_docs, docs),
        EDGE_CASE_ROWS + CONTAMINATED_DOCS[2:4],
    )


def test_removes_only_contaminated_spans(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *CONTAMINATED_DOCS, (102, "— (Éa b) c, Éa b")]
    )
    clean_docs = remove_contaminated_spans(docs, benchmark(spark, BENCHMARK_ITEMS[:4]))
    changed_rows = [
        (100, "Lead in. Tail."),
        CONTAMINATED_DOCS[1],
        *[(101, "two_words éa b")] * 2,
        (None, ""),
    ]
    assert_same_rows(
        assert_columns_preserved(clean_docs, docs),
        [*EDGE_CASE_ROWS, *changed_rows, (102, "— (c, ")],
    )
