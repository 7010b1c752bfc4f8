from dataclasses import replace
from pathlib import Path

import pytest

from edgewise import Folder, PropertyGraph, Store, run_query
from edgewise.operators import status
from tests import tiny_graph
from tests.helpers import column, read_json_lines
from tests.tiny_graph import LARGE_INT


def test_json_output_preserves_nulls_and_exact_values(spark, tiny, tmp_path):
    query = "SELECT name, age, array(score) AS scores, joined FROM Person WHERE key IN (1, 2, :key)"
    result = run_query(tiny, query, {"key": 4}, tmp_path)
    store = Store(spark, tmp_path)
    assert sorted(read_json_lines(store, "data"), key=lambda row: row["age"]) == [
        {
            "name": "Ada",
            "age": 30,
            "scores": [7.0],
            "joined": "2024-03-10T02:30:00.123999Z",
        },
        {"name": "Bo", "age": 40, "scores": [None], "joined": None},
        {"name": None, "age": LARGE_INT, "scores": [2.5], "joined": None},
    ]
    assert result.ok and column(result.data.select("age")) == [30, 40, LARGE_INT]
    assert result.metadata["row_count"] == 3 and result.metadata["execution_time"] > 0
    assert read_json_lines(store, "metadata") == [result.metadata]


def test_parameter_binding_prevents_sql_injection(tiny):
    # Simulate a SQL injection attempt.
    result = run_query(
        tiny, "SELECT id FROM Person WHERE name = :name", {"name": "' OR ''='"}
    )
    assert result.ok and result.metadata["row_count"] == 0


def test_run_query_accepts_function_returning_traversal(tiny):
    result = run_query(
        tiny, lambda graph, name: graph.V().has("name", name), {"name": "Oslo"}
    )
    assert result.data.select("id", "labels").collect() == [("City:1", ["City"])]
    assert run_query(tiny, lambda graph: graph.E().count()).metadata["row_count"] == 1
    assert (
        run_query(tiny, lambda graph: graph.E(labels=["LIVES_IN"])).metadata[
            "row_count"
        ]
        == 4
    )


@pytest.mark.parametrize(
    ("query", "error_type"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT :missing", "UNBOUND_SQL_PARAMETER"),
        ("SELECT name, age AS name FROM Person", "COLUMN_ALREADY_EXISTS"),
        ("SELECT 1 / (id - 3) FROM range(9)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_query_overwrites_previous_result(
    spark, tiny, tmp_path, query, error_type
):
    run_query(tiny, lambda graph: graph.V().id(), output=tmp_path)
    result = run_query(tiny, query, output=tmp_path)
    assert not result.ok and result.data.count() == result.metadata["row_count"] == 0
    assert result.metadata["error"] and result.metadata["error_type"] == error_type
    store = Store(spark, tmp_path)
    assert read_json_lines(store, "data") == [] and read_json_lines(
        store, "metadata"
    ) == [result.metadata]


def test_status_reports_each_failing_source_until_fixed(spark, tiny, tmp_path):
    def get_status():
        return status.check_status(
            PropertyGraph(tiny_graph.MAPPING, Folder(spark, str(tmp_path)))
        )

    assert get_status().status == "disconnected"
    # Simulate a corrupt Parquet file.
    Path(tmp_path, "knows.parquet").write_text("not a table")
    tiny.tables["person"].drop("home").write.parquet(str(tmp_path / "person.parquet"))
    report = get_status()
    assert report.status == "connected"
    assert [check.row_count for check in report.checks] == [5, None, None, None]
    failed_sources = [message.split(": ")[0] for message in report.error.split(" | ")]
    assert failed_sources == ["City", "KNOWS", "LIVES_IN"]

    tiny.tables["city"].write.parquet(str(tmp_path / "city.parquet"))
    assert "City" not in get_status().error
    assert status.check_status(tiny).error is None


def test_status_is_disconnected_if_constant_query_fails(spark, tiny, monkeypatch):
    assert status.constant_row(spark).first().result == 1
    monkeypatch.setattr(
        status, "constant_row", lambda _: spark.sql("SELECT raise_error('down')")
    )
    report = status.check_status(
        PropertyGraph(replace(tiny.mapping, edges=[]), tiny.tables)
    )
    assert report.status == "disconnected" and "down" in report.error
