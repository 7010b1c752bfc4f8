"""Tests for jobs and operators on small synthetic inputs with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from edgewise import Tables
from edgewise.learning.classes import classify_vertices
from edgewise.operators.json_properties import explode_json_members
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.assets import load_asset_graph
from edgewise.sources.films import FILM_SCHEMAS, load_film_graph
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, column
from tests.verify import JOBS

DEEPLY_NESTED_JSON = "[" * 1100 + '{"k": "]"}' + "]" * 1100


def at(hours):
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def make_film_tables(spark, **rows_by_table):
    """Build the film tables from rows that may omit trailing nulls."""
    dfs = {}
    for name, schema in FILM_SCHEMAS.items():
        dfs[name] = create_local_df(spark, rows_by_table.get(name, []), schema)
    return Tables(spark, dfs)


def link(link_id, src, dst, hours):
    return link_id, src, dst, 1, "app", at(hours), at(hours)


def test_merge_counts_equal_sized_batches_in_same_month(spark, tmp_path):
    counts = []
    for link_ids in ([1, 2], [3, 4], [3, 4], [4, 5, 6]):
        tables = make_film_tables(
            spark, links=[link(link_id, 1, 2, link_id) for link_id in link_ids]
        )
        counts.append(
            JOBS["merge_link_pairs"](spark, tables, tmp_path).first().link_count
        )
    assert counts == [2, 4, 4, 6]


@pytest.mark.parametrize("told_by", ["neighbours", "group", "number"])
def test_classifier_supports_many_classes(spark, told_by):
    vertices_df = spark.range(600).selectExpr(
        "id",
        "if(id % 10 = 0, NULL, string(id div 10)) AS known",
        f"{'id div 10' if told_by == 'group' else 0} AS town",
        f"{'id div 10' if told_by == 'number' else 0} AS age",
    )
    cliques_df = vertices_df.selectExpr(
        "id AS src", "explode(sequence(id, id - id % 10 + 9)) AS dst"
    )
    edges_df = cliques_df.where(f"src < dst AND {told_by == 'neighbours'}")
    predictions_df = classify_vertices(vertices_df, edges_df, ["age"], "town").drop(
        "confidence"
    )
    assert_same_rows(predictions_df, [(10 * n, str(n)) for n in range(60)])


def test_classifier_predicts_rare_class_from_combined_features(spark):
    # Nine classes outnumber the rare class on each feature value, but none has all three at once.
    rows = [(None, 99, 99, 99), *[("rare", 99, 99, 99)] * 5]
    for n in range(9):
        rows += [(str(n), n, n, n)] * (40 + 5 * n)
        rows += [(str(n), 99, n, n), (str(n), n, 99, n), (str(n), n, n, 99)] * 6
    schema = "id long, known string, town int, age int, height int"
    vertices_df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    )
    edges_df = create_local_df(spark, [], "src long, dst long")
    predictions_df = classify_vertices(
        vertices_df, edges_df, ["age", "height"], "town"
    ).drop("confidence")
    assert_same_rows(predictions_df, [(0, "rare")])


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_BYTES_SETTING: 250}], ids=["whole", "blocks"]
)
def test_confidence_is_normalized_over_all_classes(spark, settings):
    vertices_df = spark.range(61).selectExpr(
        "id", "if(id > 0, string(id % 12), NULL) known", "0 town"
    )
    edges_df = create_local_df(spark, [], "src long, dst long")
    with scoped_settings(spark, settings):
        prediction = classify_vertices(vertices_df, edges_df, [], "town").first()
    assert prediction.confidence == pytest.approx(1 / 12)


def test_accepts_valid_json_exceeding_parser_limits(spark):
    long_numbers = (
        f'"a": {"7" * 5000}, "b": -1.5{"0" * 5000}, "c": 1e400, "d": "{"7" * 1000}"'
    )
    profiles = [f'{{"a": {DEEPLY_NESTED_JSON}, "b": 1}}', f"{{{long_numbers}}}"]
    # Intentionally malformed: a deeply nested missing colon, an extra bracket and a leading zero.
    profiles += [
        f'{{"a": {text}}}'
        for text in (
            DEEPLY_NESTED_JSON.replace(":", ""),
            DEEPLY_NESTED_JSON + "]",
            "07" * 2500,
        )
    ]
    profiles_df = create_local_df(spark, enumerate(profiles), "n int, text string")
    members_df = explode_json_members(profiles_df, "n", "text")
    expected = [(0, "a", "array", None, None, None), (0, "b", "integer", None, 1, None)]
    expected += [(1, name, "float", None, None, float("inf")) for name in "ac"]
    expected += [
        (1, "b", "float", None, None, -1.5),
        (1, "d", "string", "7" * 1000, None, None),
    ]
    assert_same_rows(members_df, expected)


def test_credits_with_same_key_and_different_types_are_distinct_edges(spark):
    tables = make_film_tables(
        spark,
        people=zip([1]),
        movies=zip([7]),
        acting_credits=[(5, 1, 7)],
        directing_credits=[(5, 1, 7)],
    )
    edge_types = ["ACTED_IN", "DIRECTED"]
    person = load_film_graph(spark, tables).match("a", "Person")
    pattern = person.out(edge_types, "m", "r").in_(edge_types, "b", "s")
    assert_same_rows(pattern.select("r.type", "s.type"), [edge_types, edge_types[::-1]])


def test_labels_and_types_can_come_from_columns(spark):
    vertices = [(1, ["B", "A", "B", None]), (2, ["B", "it's"]), (3, None)]
    edges = [(1, "OWNS", 1, 2), (2, None, 2, 3), (3, "OWNS", 2, 3)]
    properties = "name string, tier string, balance long, score double, opened_at date, tags string"
    tables = {
        "vertices_after": (
            vertices,
            f"vertex_id long, labels array<string>, {properties}",
        ),
        "edges_after": (
            edges,
            "edge_id long, edge_type string, src_id long, dst_id long, amount long, note string",
        ),
    }
    tables = {name: create_local_df(spark, *table) for name, table in tables.items()}
    graph = load_asset_graph(spark, Tables(spark, tables))
    expected = [("Vertex:1", ["A", "B"]), ("Vertex:2", ["B", "it's"])]
    assert_same_rows(graph.V(labels=["A", "B"]).elements().drop("properties"), expected)
    assert column(graph.V(labels=["it's"]).id()) == ["Vertex:2"]
    assert column(graph.V().has_label("A").out("OWNS").label()) == ["B", "it's"]
    assert_same_rows(graph.E().has_label("OWNS").group_count(), [("OWNS", 2)])
    owners = graph.match("a", "B").out("OWNS", "b", label="B")
    assert_same_rows(owners.select("a.key", "b.key"), [(1, 2)])


def test_timed_rings_require_increasing_timestamps_within_one_day(spark):
    links = [link(1, 1, 2, 0), link(2, 2, 3, 1), link(2, 2, 3, 1), link(3, 2, 3, 0)]
    links += [link(4, 3, 1, 24), link(5, 3, 1, 24.001), link(6, 3, 1, 1)]
    cycles_df = JOBS["timed_rings"](
        spark, make_film_tables(spark, people=zip([1, 2, 3]), links=links)
    )
    assert_same_rows(cycles_df, [(1, 2, 4, 1, 86_400_000_000)])


def test_as_of_join_applies_changes_at_or_before_link_time(spark):
    people = [(1, "a", 30, "Old"), (2, "b", 30, "Home")]
    changes = [
        (1, 1, "upsert", at(2), at(9), "a", 30, "Tied"),
        (2, 1, "upsert", at(2), at(2), "a", 30, "New"),
        (3, 2, "delete", at(3), at(3)),
        (4, 2, "upsert", at(5), at(5)),
    ]
    links = [link(hour, 1, 2, hour) for hour in range(1, 6)]
    tables = make_film_tables(spark, people=people, person_changes=changes, links=links)
    expected = [(1, "Old", "Home"), (2, "New", "Home"), (5, "New", None)]
    assert_same_rows(JOBS["links_as_of"](spark, tables), expected)


def test_fanout_session_allows_gaps_of_exactly_five_minutes(spark, tmp_path):
    links = [link(n, 1, min(n, 9), n / 12) for n in range(11)]
    links += [link(20 + n, 2, n, n / 12 + (n > 4) / 3600) for n in range(10)]
    make_film_tables(spark, links=links)["links"].write.parquet(
        str(tmp_path / "links.parquet")
    )
    alerts_df = JOBS["stream_fanout_alerts"](spark, tmp_path)
    assert_same_rows(alerts_df, [(1, at(0), at(10 / 12), 11, 10)])


def test_schema_drift_skips_failed_and_malformed_fetches(spark):
    old_body = '{"nodes": [{"label": "A", "properties": ["x", "y"]}]}'
    new_body = '{"nodes": [{"label": "A", "properties": ["y"]}], "relationships": [{"type": "A"}]}'
    fetches = [
        (4, 200, old_body),
        (3, 500, "{}"),
        (2, 200, new_body[:-1]),
        (1, 200, new_body),
    ]
    rows = [
        (key, "g", at(hour), *response) for hour, (key, *response) in enumerate(fetches)
    ]
    schema = (
        "fetch_id long, graph_name string, fetched_at timestamp_ntz, http_status int"
    )
    tables = Tables(
        spark,
        {"schema_documents": create_local_df(spark, rows, f"{schema}, body string")},
    )
    expected = [
        (1, "vertex", "A", "x", "g", "removed"),
        (1, "edge", "A", None, "g", "added"),
    ]
    assert_same_rows(JOBS["schema_drift"](spark, tables), expected)
