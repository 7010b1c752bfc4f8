"""Tests for the shuffles and output of edge validation jobs, using a synthetic graph."""

import re
from datetime import datetime

import pytest

from edgewise import EdgeSource, End, GraphMapping, PropertyGraph, Tables, VertexSource
from edgewise.operators.storage import write_clean_graph
from edgewise.plans.skew import HOT_ROWS_SETTING, with_half_size_partitions
from edgewise.session import scoped_settings
from edgewise.sources.films import FILM_SCHEMAS, load_film_graph
from edgewise.sources.store import StoreTransaction, Store
from edgewise.sources.tables import create_local_df
from edgewise.streaming.ingest import ingest_edges, read_outcomes
from tests.helpers import assert_same_rows, physical_plan
from tests.verify import JOBS, run_and_verify

DAY = datetime(2025, 1, 1)
STRING_COLUMNS = {"id", "type", "start_label", "start_id", "end_label", "end_id"}


def link(link_id, src, dst, note=None):
    return link_id, src, dst, None, None, None, DAY, note


VALID_LINKS = [
    link(1, 1, 2),
    link(1, 1, 2, "the same id with another note"),
    link(1, 3, 2),
    link(2, 2, 2, ""),
    link(None, 2, 3),
    *(link(link_id, 1, 3) for link_id in range(10, 30)),
]
NULL_ENDPOINT_LINKS = [link(3, None, 1), link(4, 9, None), link(5, None, None)]
DANGLING_LINKS = [link(6, 9, 1), link(7, 1, 9), link(2, 2, 9)]
DUPLICATE_LINKS = [
    VALID_LINKS[0],
    VALID_LINKS[0],
    VALID_LINKS[4],
    NULL_ENDPOINT_LINKS[0],
    DANGLING_LINKS[1],
]


@pytest.fixture
def tables(spark, tmp_path):
    """Write Parquet tables with three people and all the links above, and return their directory."""
    tables_dir = tmp_path / "tables"
    rows_by_table = {
        "people": [(1,), (2,), (3,)],
        "links": VALID_LINKS + NULL_ENDPOINT_LINKS + DANGLING_LINKS + DUPLICATE_LINKS,
    }
    for table, schema in FILM_SCHEMAS.items():
        create_local_df(spark, rows_by_table.get(table, []), schema).write.parquet(
            f"{tables_dir}/{table}.parquet"
        )
    return tables_dir


@pytest.fixture(params=["broadcast", "shuffled", "hubs"])
def joins(request, spark):
    """Run the test with each strategy for joining edges to vertices."""
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": -1}
    settings = {
        "broadcast": {},
        "shuffled": no_broadcast,
        "hubs": {**no_broadcast, HOT_ROWS_SETTING: 6},
    }
    with scoped_settings(spark, settings[request.param]):
        yield request.param


@pytest.fixture
def shuffles(monkeypatch):
    """Record the input columns of each shuffle in the plan that writes the edge table."""
    shuffle_columns = []
    original_split = StoreTransaction.split

    def split_spy(txn, df, *args, **kwargs):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df)
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_split(txn, df, *args, **kwargs)

    monkeypatch.setattr(StoreTransaction, "split", split_spy)
    return shuffle_columns


def links_to_edges(spark, tables_dir, links):
    """Project link rows to the graph's edge schema, including string IDs."""
    graph = load_film_graph(spark, tables_dir)
    links_df = create_local_df(spark, links, FILM_SCHEMAS["links"])
    return links_df.selectExpr(*graph.projection(graph.source("CONNECTS_TO")))


def test_store_shuffles_links_once_per_endpoint_without_string_ids(
    spark, tables, joins, shuffles
):
    JOBS["build_graph_store"](spark, tables)
    assert sum("note" in columns for columns in shuffles) == (
        1 if joins == "broadcast" else 2
    )
    assert not STRING_COLUMNS & set().union(*shuffles)


@pytest.mark.usefixtures("joins")
def test_store_handles_nulls_duplicates_and_shared_ids(spark, tables, tmp_path):
    counts_df = JOBS["build_graph_store"](spark, tables, tmp_path / "output")
    outcomes = {
        "stored": VALID_LINKS,
        "null_end": NULL_ENDPOINT_LINKS,
        "dangling": DANGLING_LINKS,
        "repeat": DUPLICATE_LINKS,
    }
    expected = [
        ("CONNECTS_TO", outcome, len(links)) for outcome, links in outcomes.items()
    ]
    assert_same_rows(counts_df, [("Person", "stored", 3), *expected])
    store = Store(spark, tmp_path / "output")
    for outcome, links in outcomes.items():
        quarantined_df = store.read("quarantine").where(f"_outcome = '{outcome}'")
        result_df = store.read("edges") if outcome == "stored" else quarantined_df
        expected_df = links_to_edges(spark, tables, set(links))
        assert_same_rows(result_df.select(expected_df.columns), expected_df.collect())


@pytest.mark.usefixtures("joins")
def test_store_handles_dirty_and_empty_tables(spark, odd_dir, empty_dir):
    assert run_and_verify(spark, "build_graph_store", odd_dir)
    assert not run_and_verify(spark, "build_graph_store", empty_dir)


@pytest.mark.usefixtures("joins")
def test_edge_ids_and_types_are_preserved_regardless_of_column_names(spark):
    endpoints = End("Stop", "dst"), End("Stop", "src")
    sources = [
        EdgeSource(
            "BACK",
            "legs",
            *endpoints,
            "id",
            {"from stop": "dst", "a.b": "key"},
            repeats=True,
        ),
        EdgeSource("KEYLESS", "legs", *endpoints),
    ]
    legs_df = create_local_df(
        spark, [("007", 1, 2, 0.5)], "id string, src int, dst int, key double"
    )
    mapping = GraphMapping("routes", [VertexSource("Stop", "stops", "id")], sources)
    graph = PropertyGraph(
        mapping, Tables(spark, {"stops": spark.range(3), "legs": legs_df})
    )
    store = Store(spark)
    write_clean_graph(graph, store)
    assert store.read("edges").dtypes == graph.edges().dtypes
    assert_same_rows(store.read("edges"), graph.edges().collect())


def test_stream_shuffles_links_once_per_endpoint_without_string_ids(
    spark, tables, joins, shuffles
):
    JOBS["stream_link_ingest"](spark, tables)
    assert sum("note" in columns for columns in shuffles) == (
        1 if joins == "broadcast" else 2
    )
    assert not STRING_COLUMNS & set().union(*shuffles)


@pytest.mark.usefixtures("joins")
def test_stream_handles_nulls_duplicates_and_shared_ids_across_batches(
    spark, tables, tmp_path
):
    JOBS["stream_link_ingest"](spark, tables, tmp_path / "output")
    graph = load_film_graph(spark, tables)
    store = Store(spark, tmp_path / "output")
    existing_id_links = [
        VALID_LINKS[0],
        NULL_ENDPOINT_LINKS[0],
        DANGLING_LINKS[0],
        link(1, 3, 3),
    ]
    new_link = link(8, 1, 2)
    null_id_link = VALID_LINKS[4]
    for links in ([*existing_id_links, new_link, new_link, null_id_link], []):
        batch_df = create_local_df(spark, links, FILM_SCHEMAS["links"])
        with store.commit() as txn:
            ingest_edges(graph, graph.source("CONNECTS_TO"), txn, batch_df)
    outcomes = {
        "stored": [*VALID_LINKS, new_link, null_id_link],
        "null_end": NULL_ENDPOINT_LINKS,
        "dangling": DANGLING_LINKS,
    }
    expected = [
        (*edge, outcome)
        for outcome, links in outcomes.items()
        for edge in links_to_edges(spark, tables, links).collect()
    ]
    assert_same_rows(read_outcomes(store), expected)
    assert store.read("edges").dtypes == links_to_edges(spark, tables, []).dtypes


def test_half_size_partitions_derive_from_session_config_without_modifying_it(spark):
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {"spark.sql.shuffle.partitions": "30", partition_size_key: "2k"}
    with scoped_settings(spark, settings):
        derived_session = with_half_size_partitions(spark.range(1)).sparkSession
        assert list(map(derived_session.conf.get, settings)) == ["60", "1024"]
        assert list(map(spark.conf.get, settings)) == ["30", "2k"]
