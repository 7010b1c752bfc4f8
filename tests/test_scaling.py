"""Test bounds on shuffle volume, rows written and rows per task using synthetic graphs."""

import gzip
import json
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name

from edgewise.algorithms import communities, components, forests, hierarchy, sketches
from edgewise.algorithms.multiway import find_cliques
from edgewise.operators import json_export
from edgewise.plans import network, skew
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import scoped_settings
from edgewise.sources.films import FILM_SCHEMAS, load_film_graph
from edgewise.sources.store import Store
from edgewise.sources.tables import create_local_df
from tests import brute_force
from tests.helpers import assert_same_rows, partition_sizes, physical_plan
from tests.verify import JOBS


def test_sketches_subsumed_by_hub_sketch_are_not_sent(spark, monkeypatch):
    message_counts = []
    original_gather = sketches.gather

    def gather_spy(messages, **aggregates):
        message_counts.append(messages.count() if "sketch" in aggregates else 0)
        return original_gather(messages, **aggregates)

    monkeypatch.setattr(sketches, "gather", gather_spy)
    edges = [*((0, v) for v in range(1, 2000)), *((v, v + 1) for v in range(1, 2010))]
    with scoped_settings(spark, {HOT_ROWS_SETTING: 500}):
        result = sketches.estimate_reach(
            create_local_df(spark, edges, "src long, dst long"), 4
        )
    neighbours = brute_force.build_undirected_adjacency(range(2011), edges)
    estimates = dict(result.collect())
    for vertex in (0, 1, 700, *range(1995, 2011)):
        reachable, expected_sizes = {vertex}, []
        for _ in range(4):
            reachable = reachable.union(*(neighbours[v] for v in reachable))
            expected_sizes.append(len(reachable))
        assert estimates[vertex] == pytest.approx(expected_sizes, rel=0.15)
    assert len(estimates) == 2011 and sum(message_counts) < 200


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    """Write a film graph of 2,000 people who all link to person 0, the only verified person."""
    output_dir = tmp_path_factory.mktemp("star")
    timestamp = "timestamp_ntz'2025-01-01 00:00:00'"
    timestamp_exprs = f"{timestamp} AS created_at", f"{timestamp} AS received_at"
    exprs_by_table = {
        "people": ("id AS person_id", "id = 0 AS verified"),
        "links": ("id AS link_id", "id AS src_id", "0L AS dst_id", *timestamp_exprs),
    }
    for table, schema in FILM_SCHEMAS.items():
        df = create_local_df(spark, [], schema)
        if table in exprs_by_table:
            df = df.unionByName(
                spark.range(2000).selectExpr(*exprs_by_table[table]), True
            )
        df.coalesce(1).write.parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to shuffle small tables as it would large ones."""
    settings = {
        HOT_ROWS_SETTING: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


def rows_per_file(spark, store_dir, table):
    df = Store(spark, store_dir).read(table).select(input_file_name().alias("file"))
    return [row["count"] for row in df.groupBy("file").count().collect()]


@pytest.mark.usefixtures("as_if_large")
def test_stream_ingest_splits_hub_links_across_tasks(spark, star_dir, tmp_path):
    JOBS["stream_link_ingest"](spark, star_dir, tmp_path)
    sizes = rows_per_file(spark, tmp_path, "edges")
    assert sum(sizes) == 2000 and max(sizes) < 800


@pytest.mark.usefixtures("as_if_large")
def test_build_graph_store_splits_hub_edges_across_tasks(spark, star_dir, tmp_path):
    JOBS["build_graph_store"](spark, star_dir, tmp_path)
    sizes = rows_per_file(spark, tmp_path, "edges")
    assert sum(sizes) == 2000 and max(sizes) < 800


def test_euler_tour_ranking_avoids_full_rewrite_per_pass(spark, monkeypatch):
    rows_written, original_save = [], hierarchy.save

    def save_spy(df, **metrics):
        saved = original_save(df, **metrics, written="count(1)")
        rows_written.append(saved.metrics["written"])
        return saved

    monkeypatch.setattr(hierarchy, "save", save_spy)
    with scoped_settings(spark, {HOT_ROWS_SETTING: 1000}):
        result = forests.cut_vertices(
            spark.range(1, 4001).selectExpr("0L AS src", "id AS dst")
        )
    leaves = list(range(1, 4001))
    assert_same_rows(
        result, [(0, 4000, 3999, leaves), *((v, 1, 0, [0]) for v in leaves)]
    )
    assert sum(rows_written) < 8 * 2 * len(leaves)


@pytest.mark.usefixtures("as_if_large")
def test_find_cliques_splits_hub_cliques_across_tasks(spark):
    hubs = [-3, -2, -1]
    edges = [*combinations(hubs, 2), *((hub, v) for hub in hubs for v in range(2000))]
    result = find_cliques(create_local_df(spark, edges, "src long, dst long"), 4)
    assert_same_rows(result, [([*hubs, v],) for v in range(2000)])
    assert max(partition_sizes(result)) < 800


@pytest.mark.usefixtures("as_if_large")
def test_merge_duplicate_vertices_splits_hub_edges_across_tasks(
    spark, star_dir, tmp_path
):
    JOBS["merge_duplicate_vertices"](spark, star_dir, tmp_path)
    sizes = rows_per_file(spark, tmp_path, "edges")
    assert sum(sizes) == 2000 and max(sizes) < 800


def test_burst_detection_bounds_task_size_for_large_batch(spark, star_dir, tmp_path):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "_MOST_TASK_ROWS", 100)
        JOBS["stream_fanout_alerts"](spark, star_dir, tmp_path)
    sizes = rows_per_file(spark, tmp_path, "bursts")
    assert sum(sizes) == 2000 and max(sizes) < 150


@pytest.fixture
def supersteps(monkeypatch):
    """Record the physical plan and metrics of each superstep."""
    steps = []
    original_checkpoint = network.checkpoint

    def checkpoint_spy(df, **metrics):
        saved = original_checkpoint(df, **metrics)
        steps.append((physical_plan(df), saved.metrics))
        return saved

    monkeypatch.setattr(network, "checkpoint", checkpoint_spy)
    return steps


def test_louvain_sweep_shuffles_non_hub_votes_once(spark, supersteps):
    clique_edges = [
        pair for start in (0, 6) for pair in combinations(range(start, start + 6), 2)
    ]
    edges_df = create_local_df(spark, [*clique_edges, (0, 6)], "src long, dst long")
    members, _ = communities.louvain(edges_df, sweeps=2, least_gain=1)
    # Expect one exchange each for the cached arcs, the senders and the votes.
    assert len(re.findall(r"^\(\d+\) Exchange", supersteps[0][0], re.MULTILINE)) == 3
    with scoped_settings(spark, {HOT_ROWS_SETTING: 5}):
        assert_same_rows(
            communities.louvain(edges_df, sweeps=2, least_gain=1)[0], members.collect()
        )


@pytest.mark.parametrize(("starts", "shuffled"), [("verified", False), ("true", True)])
def test_hop_from_small_frontier_does_not_shuffle_edges(
    spark, star_dir, starts, shuffled
):
    settings = {
        BROADCAST_BYTES_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with scoped_settings(spark, settings):
        edges = (
            load_film_graph(spark, star_dir)
            .V()
            .where(starts)
            .keep(origin="id")
            .in_e()
            .rows
        )
        assert ("hashpartitioning" in physical_plan(edges)) == shuffled
        assert edges.count() == 2000


def test_large_export_is_gzipped_and_round_trips(
    spark, star_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_export, "_PLAIN_TABLE_BYTES", 1000)
    uncompressed = JOBS["export_graph_json"](
        spark, star_dir, tmp_path / "plain", compression="none"
    )
    assert_same_rows(
        JOBS["export_graph_json"](spark, star_dir, tmp_path / "auto"),
        uncompressed.collect(),
    )
    contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "auto").rglob("part-*")
    ]
    assert (
        len(
            {
                json.loads(line)["id"]
                for content in contents
                for line in content.splitlines()
            }
        )
        == 4000
    )
    assert not list((tmp_path / "plain").rglob("*.gz"))


@pytest.mark.usefixtures("as_if_large")
def test_vertex_degrees_bounds_task_size_for_hub(spark, star_dir, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 100)
    graph = load_film_graph(spark, star_dir)
    links = graph.source("CONNECTS_TO")
    assert max(partition_sizes(graph.attached(graph.frame(links), links))) < 800
    degrees = JOBS["vertex_degrees"](spark, star_dir)
    assert re.search(r"hashpartitioning\(l1.*, 20\)", physical_plan(degrees))
    leaf_degrees = [(f"Person:{key}", 1, 0, 1) for key in range(1, 2000)]
    assert_same_rows(degrees, [("Person:0", 1, 2000, 1999), *leaf_degrees])


def test_vertices_in_hub_scc_send_messages_at_most_twice(spark, supersteps):
    rng = random.Random(2)
    arcs = {
        (v, w) for v in range(600) for w in ((v + 1) % 600, *rng.sample(range(600), 2))
    }
    arcs = [(a, b) for a, b in arcs | {(v, 0) for v in range(0, 600, 6)} if a != b]
    with scoped_settings(spark, {HOT_ROWS_SETTING: 50}):
        result = components.strong_components(
            create_local_df(spark, arcs, "src long, dst long")
        )
    assert_same_rows(result, [(v, 0) for v in range(600)])
    assert sum(metrics.get("moving", 0) for _, metrics in supersteps) <= 2 * 600


@pytest.mark.usefixtures("as_if_large")
def test_minimum_forest_bounds_task_size_for_edge_selection(spark, monkeypatch):
    sizes, original_gather = [], forests.gather

    def gather_spy(arcs, **aggregates):
        sizes.extend(partition_sizes(arcs) if "pick" in aggregates else [])
        return original_gather(arcs, **aggregates)

    monkeypatch.setattr(forests, "gather", gather_spy)
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 200)
    edges_df = create_local_df(spark, combinations(range(60), 2), "src long, dst long")
    forest = forests.minimum_forest(
        edges_df.selectExpr("*", "struct(src, dst) AS edge")
    )
    assert_same_rows(forest.select("edge.*"), [(0, v) for v in range(1, 60)])
    assert max(sizes) <= 200
