"""Test the outputs that jobs write in addition to the DataFrames they return."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from edgewise import Folder, MappingError, Store, cli
from edgewise.operators import answers, documents
from edgewise.operators.json_export import read_export
from edgewise.operators.storage import read_graph
from edgewise.operators.summary import summarise_structure
from edgewise.sources.films import load_film_graph
from tests.brute_force import ReferenceData, canonical, element_records, parse_json
from tests.helpers import assert_same_rows, read_json_lines
from tests.verify import JOBS


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that runs a job on the edge-case tables and returns (rows, output store)."""

    def run_job(name, **parameters):
        rows = JOBS[name](spark, odd_dir, tmp_path, **parameters).collect()
        return rows, Store(spark, tmp_path)

    return run_job


def test_summary_document(run):
    rows, store = run("graph_summary")
    counts = {(row.kind, row.label): row.elements for row in rows}
    (summary,) = read_json_lines(store, "summary")
    assert summary["source"].startswith("films in /") and summary["graphType"]
    assert summary["totalNodes"] == counts["vertex", None]
    assert summary["nodeLabels"] == [
        {"label": label, "count": counts["vertex", label]}
        for label in ("Movie", "Person")
    ]
    assert (
        sum(entry["count"] for entry in summary["relationshipTypes"])
        == counts["edge", None]
    )
    assert summary["totalRelationships"] == counts["edge", None]


def test_written_schema_document_passes_audit(spark, run, odd_dir):
    _, store = run("schema_catalog")
    (document,) = read_json_lines(store, "schema")
    properties = ["genres", "rating", "release_year", "synopsis", "title"]
    assert document["nodes"][0] == {
        "label": "Movie",
        "count": 30,
        "properties": properties,
    }
    assert document["relationships"][-1] == {
        "type": "SEQUEL_OF",
        "count": 15,
        "properties": [],
    }

    fetches_df = documents.read_fetches_from_files(
        spark, *store.paths("schema"), "films"
    )
    audit_df = documents.audit(fetches_df, load_film_graph(spark, odd_dir))
    diff_df = audit_df.selectExpr("claimed - actual", "undocumented", "unknown")
    assert_same_rows(diff_df, [(0, [], [])] * 6)


def test_status_report(run, odd_dir):
    rows, store = run("source_status")
    (report,) = read_json_lines(store, "status")
    assert (report["status"], report["database"]) == ("connected", str(odd_dir))
    assert report["error"] == " | ".join(
        f"{row.source}: {row.error}" for row in rows if row.error
    )


def test_graph_store_build_is_idempotent_and_quarantines_invalid_edges(
    spark, run, tmp_path
):
    first_rows, _ = run("build_graph_store")
    edges = read_graph(spark, tmp_path).edges().collect()
    second_rows, store = run("build_graph_store")
    stored_graph = read_graph(spark, tmp_path)
    assert_same_rows(second_rows, first_rows)
    assert_same_rows(stored_graph.edges(), edges)
    assert len({edge.id for edge in edges}) == len(edges)
    assert {row.dangling for row in summarise_structure(stored_graph).collect()} == {0}
    reasons = {row["_outcome"] for row in store.read("quarantine").collect()}
    assert reasons == {"repeat", "null_end", "dangling"}


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.union(df.limit(1)), "2 rows of Person have the key"),
        (lambda df: df.withColumn("age", lit("old")), "declared int but is string"),
        (lambda df: df.drop("city"), "no column city"),
    ],
)
def test_invalid_sources_are_rejected_before_any_write(
    spark, odd_dir, tmp_path, spoil, message
):
    tables = Folder(spark, str(odd_dir))
    with pytest.raises(MappingError, match=message):
        JOBS["build_graph_store"](
            spark, tables.replacing(people=spoil(tables["people"])), tmp_path
        )
    assert not any(tmp_path.iterdir())


def test_subgraph_is_self_contained_and_preserves_properties(
    spark, run, odd_dir, tmp_path
):
    run("export_subgraph")
    graph = load_film_graph(spark, odd_dir)
    subgraph = read_graph(spark, tmp_path)
    assert subgraph.vertices().exceptAll(graph.vertices()).isEmpty()
    assert subgraph.edges().exceptAll(graph.edges()).isEmpty()
    assert {row.dangling for row in summarise_structure(subgraph).collect()} == {0}


def test_external_reader_sees_each_element_once_after_reexport(run, odd_dir, tmp_path):
    run("export_graph_json")
    run("export_graph_json")
    folders = json.loads(max(tmp_path.glob("_manifests/*.json")).read_text())["notes"][
        "folders"
    ]
    records = element_records(ReferenceData(odd_dir)).values()
    for table, field in (("nodes", "labels"), ("relationships", "type")):
        expected = (record for record in records if field in record)
        files = (tmp_path / folders[table]).rglob("part-*")
        actual = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert sorted(map(canonical, actual)) == sorted(map(canonical, expected))


def test_export_round_trip_preserves_types(spark, run, odd_dir):
    exported_dfs = read_export(run("export_graph_json")[1])
    graph = load_film_graph(spark, odd_dir)
    people_df = graph.V(labels=["Person"]).value_map()
    links_df = graph.E(labels=["CONNECTS_TO"]).dedup().value_map()
    for name, expected_df in (("Person", people_df), ("CONNECTS_TO-Person", links_df)):
        actual_df = exported_dfs[name].select("record.id", "record.properties.*")
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df.collect())


def test_converted_records_row_counts_and_quarantine(run):
    rows, store = run("convert_raw_records")
    written = read_json_lines(store, "records")
    converted = {row.record_id: parse_json(row.converted) for row in rows if row.ok}
    assert {line["record_id"]: line["record"] for line in written} == converted
    counts = Counter(line["result_id"] for line in written)
    assert_same_rows(store.read("row_counts").drop("unreadable"), counts.items())
    quarantined_rows = store.read("quarantine").collect()
    assert len(quarantined_rows) == len(rows) - len(converted)
    assert all(row.error and row.entries for row in quarantined_rows)


def test_screened_calls_and_error_envelopes(run):
    rows, store = run("screen_query_calls")
    envelopes = read_json_lines(store, "errors")
    assert {e["call_id"] for e in envelopes} == {
        r.call_id for r in rows if r.verdict != "accepted"
    }
    assert all(e["data"] == [] and all(e["metadata"].values()) for e in envelopes)
    for language in ("gremlin", "cypher"):
        calls = store.read(language).collect()
        assert {call.query_language for call in calls} == {language}
        assert all(isinstance(parse_json(call.parameters), dict) for call in calls)


def test_descriptions_share_schema_and_report_fallback_reason(run):
    descriptions = read_json_lines(run("describe_graph")[1], "descriptions")
    assert len({tuple(record) for record in descriptions}) == 1
    assert {record["source"] for record in descriptions} == {
        "document",
        "computed",
        "error",
    }
    for record in descriptions:
        assert bool(record["reason"]) == (record["source"] != "document")
        assert (
            bool(record["error"])
            == bool(record["error_type"])
            == (record["source"] == "error")
        )


def test_rejected_vertices_are_quarantined_with_reason(run):
    reasons_df = (
        run("import_vertex_exports")[1].read("quarantine").select("reason").distinct()
    )
    assert_same_rows(
        reasons_df, zip(["missing_id", "missing_label", "conflicting_rows"])
    )


def test_failed_query_writes_error_envelope_and_returns_no_rows(spark, tmp_path):
    assert (
        JOBS["run_graph_query"](spark, tmp_path / "nowhere", tmp_path).collect() == []
    )
    assert (
        read_json_lines(Store(spark, tmp_path), "metadata")[0]["error_type"]
        == "PATH_NOT_FOUND"
    )


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main([])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    cli.main(
        ["limit_vertices", str(odd_dir), "--output", str(tmp_path), "--set", "count=3"]
    )
    assert Store(spark, tmp_path).read("result").count() == 3
    with pytest.raises(SystemExit):
        cli.main(["limit_vertices", str(odd_dir), "--set", "colour=red"])


def test_pattern_call_envelopes_match_returned_rows(run):
    rows, store = run("answer_pattern_calls")
    envelopes = {line["call_id"]: line for line in read_json_lines(store, "envelopes")}
    assert len(envelopes) == len(rows) and {row.failed for row in rows} == {True, False}
    for row in rows:
        data = envelopes[row.call_id]["data"]
        metadata = envelopes[row.call_id]["metadata"]
        assert data == [{"m.title": title} for title in row.titles or ()]
        assert metadata["row_count"] == len(data) and metadata["execution_time"] > 0
        assert bool(metadata["error"]) == bool(metadata["error_type"]) == row.failed


@pytest.mark.parametrize(
    ("name", "record"),
    [
        ("answer_range_calls", lambda r: {r.column_name: r.title}),
        (
            "answer_hop_calls",
            lambda r: {
                "id": f"Person:{r.neighbour_id}",
                "label": "Person",
                "name": r.name,
            },
        ),
    ],
)
def test_large_results_are_paginated_and_empty_results_have_envelopes(
    run, monkeypatch, name, record
):
    monkeypatch.setattr(answers, "PAGE_RECORDS", 4)
    rows, store = run(name)
    envelopes = read_json_lines(store, "envelopes")
    pages = [
        *envelopes,
        *sorted(read_json_lines(store, "continuations"), key=lambda line: line["page"]),
    ]
    for envelope in envelopes:
        expected = [
            record(row) for row in sorted(rows) if row.call_id == envelope["call_id"]
        ]
        assert [
            r for p in pages if p["call_id"] == envelope["call_id"] for r in p["data"]
        ] == expected
        assert envelope["metadata"]["row_count"] == len(expected)
        page_count = sum(page["call_id"] == envelope["call_id"] for page in pages)
        assert envelope["metadata"]["pages"] == page_count
    assert len({row.call_id for row in rows}) < len(envelopes) < len(pages)


def test_merged_graph_preserves_edge_properties_and_has_no_dangling_edges(
    spark, run, odd_dir
):
    merged_graph = read_graph(spark, run("merge_duplicate_vertices")[1].folder)
    endpoint_cols = ["src", "dst", "start_id", "end_id"]
    original_df = load_film_graph(spark, odd_dir).edges()
    assert (
        merged_graph.edges()
        .drop(*endpoint_cols)
        .exceptAll(original_df.drop(*endpoint_cols))
        .isEmpty()
    )
    assert {row.dangling for row in summarise_structure(merged_graph).collect()} == {0}


def test_summary_with_overlapping_labels_counts_each_element_once(run):
    rows, store = run("multi_label_overlap")
    (summary,) = read_json_lines(store, "summary")
    label_counts = {
        row.label_a: row.vertices_a for row in rows if row.label_a is not None
    }
    assert {
        entry["label"]: entry["count"] for entry in summary["nodeLabels"]
    } == label_counts
    assert (summary["totalNodes"], summary["totalRelationships"]) == rows[0][-2:]
    edge_types = [entry["type"] for entry in summary["relationshipTypes"]]
    assert edge_types == ["", "OWNS", "PAID", "SENT_TO", "owns", "paid"]
