from dataclasses import replace

import pytest
from pyspark.errors import ParseException

from edgewise import (
    Database,
    EdgeSource,
    End,
    Folder,
    GraphMapping,
    MappingError,
    PropertyGraph,
    VertexSource,
)
from edgewise.operators.summary import summarise_graph
from edgewise.sources.tables import open_tables
from tests import tiny_graph
from tests.helpers import assert_same_rows, column

PERSON = VertexSource("Person", "person", "pid", ["name"])


@pytest.mark.parametrize(
    "declare",
    [
        lambda: VertexSource("", "person", "pid"),
        lambda: VertexSource(None, "person", "pid"),
        lambda: VertexSource("A:B", "person", "pid"),
        lambda: VertexSource("edges", "person", "pid"),
        lambda: VertexSource("Person", "person", "pid", {"ID": "name"}),
        lambda: EdgeSource(
            "E", "knows", End("Person", "a"), End("Person", "b"), None, ["type"]
        ),
        lambda: EdgeSource(
            "E", "knows", End("Person", "a"), End("Person", "b"), repeats=True
        ),
        lambda: GraphMapping("g", [PERSON, PERSON]),
        lambda: GraphMapping(
            "g", [PERSON], [EdgeSource("E", "t", ("Person", "a"), ("Pet", "b"))]
        ),
    ],
)
def test_invalid_mapping_is_rejected(declare):
    with pytest.raises(MappingError):
        declare()


def test_conflicting_property_types_are_rejected(tiny):
    mapping = GraphMapping(
        "g", [PERSON, VertexSource("City", "city", "cid", {"name": "cid"})]
    )
    graph = PropertyGraph(mapping, tiny.tables)
    for method in (graph.checked, graph.vertices, graph.create_views):
        with pytest.raises(MappingError, match="name is bigint in City but string"):
            method()


def test_missing_column_is_reported(tiny):
    mapping = GraphMapping("g", [replace(PERSON, properties=["height"])])
    with pytest.raises(MappingError, match="person has no column height"):
        PropertyGraph(mapping, tiny.tables).checked()


def test_edges_keep_duplicates_and_dangling_endpoints_but_drop_null_endpoints(tiny):
    assert column(tiny.edges("KNOWS").select("key")) == [10, 10, 11, 12, 13, 14, 15, 16]


def test_summary_without_edge_sources_includes_vertex_and_edge_totals(tiny):
    summary_df = summarise_graph(
        PropertyGraph(GraphMapping("g", [PERSON]), tiny.tables)
    )
    assert_same_rows(
        summary_df, [("vertex", None, 5), ("vertex", "Person", 5), ("edge", None, 0)]
    )


def test_string_keys_row_filters_and_distinct_sources(tiny):
    vertex_source = VertexSource(
        "Name", "person", "name", ["age"], where="pid != 2", distinct=True
    )
    edge_source = EdgeSource(
        "SAME", "person", End("Name", "name"), End("Name", "name"), "name"
    )
    graph = PropertyGraph(
        GraphMapping("g", [vertex_source], [edge_source], key_type="string"),
        tiny.tables,
    )
    assert_same_rows(graph.V().value_map(), [("Name:Ada", 30), ("Name:Cy 'o", None)])
    assert column(graph.V(["Name:Cy 'o"]).out().id()) == ["Name:Cy 'o"]
    assert column(graph.E(["SAME:Name:Bo"]).id()) == ["SAME:Name:Bo"]


def test_sql_resolves_unprefixed_view_names_and_binds_parameters(tiny):
    query = """
        WITH homes AS (SELECT src, name FROM LIVES_IN JOIN City ON City.key = dst)
        SELECT p.id, homes.name FROM Person p JOIN homes ON src = p.key
        WHERE p.name != :name ORDER BY p.id DESC; """
    rows = tiny.sql(query, {"name": "Cy 'o"}).collect()
    assert rows == [("Person:2", "Oslo"), ("Person:1", "Oslo")]
    assert tiny.sql("SELECT count(1) FROM vertices -- all of them").first()[0] == 8
    assert tiny.spark.table("tiny_edges").count() == 12


def test_sql_is_read_only(tiny):
    for statement in (
        "DROP VIEW tiny_edges",
        "INSERT INTO person SELECT 1",
        "SET a = b",
    ):
        with pytest.raises(ParseException):
            tiny.sql(statement)


def test_reads_tables_from_named_or_default_database(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS towns")
    tiny.tables["city"].write.saveAsTable("towns.city")
    tiny.tables["city"].limit(1).write.saveAsTable("default.city")
    mapping = GraphMapping("g", [tiny_graph.MAPPING.vertices[1]])
    for name, expected in (("towns", 3), ("", 1)):
        tables = open_tables(spark, name)
        assert isinstance(tables, Database)
        assert PropertyGraph(mapping, tables).sql("TABLE City").count() == expected


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_reads_tables_from_other_file_formats(spark, tiny, tmp_path, file_format):
    tiny.tables["city"].write.save(str(tmp_path / f"city.{file_format}"), file_format)
    graph = PropertyGraph(tiny_graph.MAPPING, Folder(spark, str(tmp_path), file_format))
    assert column(graph.V(labels=["City"]).values("name")) == ["Oslo", "Rome", "Void"]
