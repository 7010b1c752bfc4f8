"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from edgewise import cli
from edgewise.llm import jobs
from edgewise.plans.scratch import stage
from tests.helpers import assert_same_rows, connect_duckdb
from tests.llm import plain_versions as plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, prose

JOBS = [
    corpus_pipeline.run,
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.secret_scan,
    jobs.page_texts,
    jobs.bpe_round_trip,
    jobs.substring_dedup,
    jobs.token_counts,
    jobs.benchmark_overlap,
    jobs.simhash_components,
    jobs.embedding_components,
    jobs.conversation_repair,
    jobs.embedding_neighbours,
    jobs.spelling_variants,
]
TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def tables(folder):
    records = {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in TABLES
    }
    return {
        name: sorted(tuple(row.values()) for row in rows)
        for name, rows in records.items()
    }


@pytest.fixture(scope="module")
def docs(tables):
    return [row[:2] for row in tables["documents"]]


def run_jobs(spark, selected_jobs, input_dir):
    def run_job(job):
        result_df = job(spark, str(input_dir))
        return sorted(result_df.collect()), result_df.dtypes

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(selected_jobs, pool.map(run_job, selected_jobs)))


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    return run_jobs(spark, JOBS, folder)


@pytest.fixture(scope="module")
def rows(outcomes):
    return {job: job_rows for job, (job_rows, _) in outcomes.items()}


def test_toxicity_scores_meet_f1_threshold_on_held_out_set(rows, tables):
    scores = {row.doc_id: row for row in rows[jobs.toxicity_scores]}
    assert len(scores) == len(tables["documents"])
    for doc_id, row in scores.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    pairs = [
        (scores[i].predicted, toxic)
        for i, _, toxic in tables["labels"]
        if scores[i].held_out
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.75


def test_toxicity_scores_reach_high_f1_on_larger_dataset(spark, data_dir):
    scores_df = jobs.toxicity_scores(spark, data_dir / "sf0.1").where("held_out")
    labels_df = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    held_out = scores_df.join(labels_df, "doc_id").collect()
    assert sum(row.toxic for row in held_out) >= 100
    for prediction_col in ("predicted", "rejected"):
        pairs = [(row[prediction_col], row.toxic) for row in held_out]
        assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9


def test_license_scan_flags_only_documents_with_license_text(rows, docs):
    expected_ids = [
        i for i, text in docs if re.search("(?i)licen[sc]e|rights reserved", text)
    ]
    assert (
        [row.doc_id for row in rows[jobs.license_scan] if row.license]
        == expected_ids
        != []
    )


def test_secret_counts_and_digests(rows, docs):
    for row, (doc_id, text) in zip(rows[jobs.secret_scan], docs, strict=True):
        secrets = plain.secrets(text)
        spans = [":".join(map(str, secret)) for secret in secrets]
        counts = (
            [secret[0] for secret in secrets].count(kind)
            for kind in plain.GENERIC_SECRETS
        )
        assert row[:5] == (doc_id, *counts, plain.digest(spans))
        assert set(spans) <= set(row.spans.split(","))


def test_page_texts_extracts_article_content(rows, tables):
    for row, (page_id, url, page) in zip(
        rows[jobs.page_texts], tables["pages"], strict=True
    ):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        assert row == (page_id, url, text, len(text))


def test_token_ids_and_round_trip(rows, docs):
    for row, (doc_id, text) in zip(rows[jobs.bpe_round_trip], docs, strict=True):
        ids = plain.token_ids(text)
        assert row[:4] == (doc_id, len(ids), plain.digest(ids), plain.digest([text]))


def test_substring_dedup(rows, docs):
    expected = [
        (*row[:3], plain.digest(row[3:]))
        for row in plain.remove_duplicate_spans(docs, 20)
    ]
    assert rows[jobs.substring_dedup] == expected


def test_token_counts(rows, docs):
    counts = [
        (i, len(text.encode()), len(plain.PIECE_TOKENIZER.encode(text)))
        for i, text in docs
    ]
    assert rows[jobs.token_counts] == [(*row, row[2] > 4096) for row in counts]


def test_benchmark_overlap(rows, docs, tables):
    assert rows[jobs.benchmark_overlap] == [
        (
            doc_id,
            words,
            overlap,
            len(items),
            plain.digest(sorted(map(str, items))),
            overlap > 0,
        )
        for doc_id, words, overlap, items in plain.contamination(
            docs, tables["benchmark"]
        )
    ]


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.benchmark_overlap])
def test_job_matches_reference_sql(rows, folder, job):
    query = getattr(jobs, f"{job.__name__.upper()}_SQL")
    assert rows[job] == sorted(connect_duckdb(folder).sql(query).fetchall())


def test_cli_lists_jobs(capsys):
    cli.main([], cli.get_module_jobs(jobs))
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) - 1


def test_simhash_components(rows, docs):
    hashes = {doc_id: plain.simhash(text) for doc_id, text in docs}
    components = plain.hamming_components(hashes, 2)
    assert rows[jobs.simhash_components] == [
        (i, f"{hashes[i]:016x}", components[i]) for i in hashes
    ]


def test_embedding_components(rows, tables):
    expected = [
        (*row, row[0] == row[2])
        for row in plain.cosine_links(tables["embeddings"], 0.98)
    ]
    assert [row[:4] for row in rows[jobs.embedding_components]] == expected


def test_conversation_repair(rows, tables):
    assert rows[jobs.conversation_repair] == list(
        plain.build_repair_reports(tables["conversations"])
    )


def test_embedding_neighbours(rows, tables):
    vectors = {vec_id: vector for vec_id, vector, _ in tables["embeddings"]}
    expected = plain.top_k_inner_products(vectors, range(0, len(vectors), 20), 20)
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    actual = {
        (row.query_id, row.vec_id, row.score) for row in rows[jobs.embedding_neighbours]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_spelling_variants(rows, docs):
    words = [word for _, text in docs for word in plain.extract_latin_words(text)]
    assert rows[jobs.spelling_variants] == sorted(plain.spelling_groups(words))


def test_empty_tables_return_empty_results_with_same_schema(
    spark, folder, outcomes, tmp_path
):
    for name in TABLES:
        empty = pq.read_schema(folder / f"{name}.parquet").empty_table()
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    empty = run_jobs(spark, JOBS, tmp_path)
    assert empty == {job: ([], dtypes) for job, (_, dtypes) in outcomes.items()}


def test_each_pipeline_stage_transforms_its_input(spark, folder, tables, docs):
    # One synthetic document to trigger each stage before encoding.
    synthetic_rows = [
        (5001, f"{prose(1, 30)} you stupid idiot, you worthless moron"),
        (5002, prose(0, 30_000) + " more"),
        (5003, f"{prose(11, 300)} {tables['benchmark'][0][1]}"),
        (5004, "Log in with password=madeup123 today."),
    ]
    input_df = df = stage(
        documents(spark, [*docs[100:], *EDGE_CASE_ROWS, *synthetic_rows])
    )
    snapshots = [set(docs[100:] + EDGE_CASE_ROWS + synthetic_rows)]
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        df = stage(apply_stage(spark, df, str(folder)))
        snapshots.append(set(assert_columns_preserved(df, input_df)))
    for row, before, after in zip(synthetic_rows, snapshots, snapshots[1:]):
        assert row in before - after
    assert snapshots[0] > snapshots[1] > snapshots[2] > snapshots[3] and len(
        snapshots[3]
    ) == len(snapshots[4])
    assert (5004, "Log in with [REDACTED] today.") in snapshots[4] and EDGE_CASE_ROWS[
        0
    ] in snapshots[4]
    non_toxic_ids = {
        doc_id for doc_id, _, toxic in tables["labels"] if doc_id >= 100 and not toxic
    }
    assert len(non_toxic_ids - {doc_id for doc_id, _ in snapshots[1]}) <= 0.02 * len(
        non_toxic_ids
    )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, df, str(folder)).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded_df, [(doc_id, plain.token_ids(text)) for doc_id, text in snapshots[4]]
    )


def test_pipeline_encodes_documents_that_pass_all_filters(rows, docs):
    retained_ids = {
        row.doc_id for row in rows[jobs.toxicity_scores] if not row.rejected
    }
    hashes = {
        doc_id: plain.simhash(text) for doc_id, text in docs if doc_id in retained_ids
    }
    retained_ids = set(plain.hamming_components(hashes, 2).values())
    retained_ids -= {
        row.doc_id for row in rows[jobs.benchmark_overlap] if row.contaminated
    }
    encoded = {row.doc_id: row.ids for row in rows[corpus_pipeline.run]}
    assert encoded.keys() == retained_ids and len(retained_ids) > len(docs) / 2
    for (doc_id, text), scan_result in zip(docs, rows[jobs.secret_scan]):
        if doc_id in retained_ids:
            assert (encoded[doc_id] == plain.token_ids(text)) == (not scan_result.spans)
