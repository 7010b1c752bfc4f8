"""Test the scalability utilities and the physical plans that jobs produce."""

import random
import re
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from edgewise.algorithms import path_counts
from edgewise.learning import links
from edgewise.operators.bucketing import write_bucketed
from edgewise.plans import scratch
from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING, broadcast_if_small
from edgewise.plans.network import outer_join_by_id, gather, network_of
from edgewise.plans.ordering import (
    NextValue,
    PreviousValue,
    RunningTotal,
    with_ordered_scans,
)
from edgewise.plans.skew import HOT_ROWS_SETTING, find_hot_keys, with_group_size
from edgewise.session import bind_to_session, scoped_settings, get_parallelism
from edgewise.sources.films import load_film_graph
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, physical_plan
from tests.verify import JOBS


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize("hot_rows", [5, 100_000])
def test_ordered_scans_match_reference(spark, hot_rows):
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    rows = [
        (rng.choice(keys), n, rng.choice([None] * 20 + [n]), n % 3) for n in range(300)
    ]
    rows += [("cold", 0, 7, 1), ("cold", 1, None, 1)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        group = list(group)
        previous_values = accumulate(
            [None, *(row[2] for row in group)], lambda acc, x: acc if x is None else x
        )
        next_values = [*(row[1] for row in group[1:]), None]
        scans = zip(accumulate(row[3] for row in group), previous_values, next_values)
        expected += [(*row, *results) for row, results in zip(group, scans)]

    df = create_local_df(spark, rows, "key string, n int, mark int, weight int")
    scans = {
        "total": RunningTotal("weight"),
        "last": PreviousValue("mark"),
        "next": NextValue("n"),
    }
    with scoped_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        assert_same_rows(with_ordered_scans(df, ["key"], ["n"], **scans), expected)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_ordered_scan_splits_hot_group_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "id div 4000 AS key")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_ordered_scans(df, ["key"], ["id"], n=RunningTotal())
        assert largest_partition_fraction(numbered_df.where("n = id + 1")) < 0.5


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_hot_key_count_is_bounded(spark):
    df = spark.range(20_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key")
    hot_keys = find_hot_keys(df, ["key"]).collect()
    assert len(hot_keys) == 4 * get_parallelism(spark) and hot_keys[0].key == -1
    assert find_hot_keys(spark.range(100), ["id"]) is None


def test_with_group_size_supports_aqe_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    df = spark.range(0, 40_000, 1, 8).selectExpr("id", "if(id % 9 > 0, 0, id) AS key")
    with scoped_settings(spark, settings):
        result = with_group_size(df, "key", "size")
        result.collect()
    assert "skew=true" in physical_plan(result)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_hub_sends_one_message_per_arc_across_partitions(spark):
    star = spark.range(1, 2001).selectExpr("0L AS src", "id AS dst")
    with network_of(star) as network:
        messages = network.send(spark.range(1))
        assert messages.count() == messages.select("id").distinct().count() == 2000
        assert largest_partition_fraction(messages) < 0.8


def test_superstep_shuffles_only_messages_and_tolerates_cache_loss(spark):
    original_conf = spark.conf.getAll
    with network_of(
        spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    ) as network:
        state = network.advance(network.out_totals(value="min(dst)")).rows
        next_state = outer_join_by_id(
            state, gather(network.send(state), heard="min(value)")
        )
        plan = physical_plan(bind_to_session(next_state, network.session))
        # One exchange shuffles the messages; the other is in the plan of the cached arcs.
        assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
        assert spark.conf.getAll == original_conf
        spark.catalog.clearCache()
        state = network.advance(next_state).rows
    assert_same_rows(state, [(v, (v + 1) % 50, v) for v in range(50)])
    assert spark.conf.getAll == original_conf


def test_incrementally_updated_state_is_complete_and_needs_no_shuffle(spark):
    with network_of(spark.range(50).selectExpr("id AS src", "id AS dst")) as network:
        state, full_write_flags = (
            network.advance(network.out_totals(value="count(1)")),
            [],
        )
        for vertex in (1, 2, 3, 2):
            update_exprs = (
                f"value + int(id = {vertex}) AS value",
                f"id = {vertex} AS changed",
            )
            state = network.amend(state.rows.selectExpr("id", *update_exprs))
            full_write_flags.append(state.metrics["whole"])
        assert (
            full_write_flags == [True, False, False, False]
            and network.last_written.count() == 2
        )
        grouped_df = gather(state.rows, value="sum(value)")
        assert "Exchange" not in physical_plan(
            bind_to_session(grouped_df, network.session)
        )
    assert_same_rows(grouped_df, enumerate([1, 2, 3, 2] + [1] * 46))


@pytest.mark.parametrize(("hot_rows", "regrouped"), [(6, [1, 2]), (50, range(50))])
def test_large_state_regroups_only_senders_and_receivers(spark, hot_rows, regrouped):
    ring = spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    with scoped_settings(spark, {HOT_ROWS_SETTING: hot_rows}), network_of(
        ring
    ) as network:
        state = network.advance(network.out_totals(value="count(1)")).rows
        state = network.amend(state.selectExpr("*", "id = 1 AS changed")).rows
        senders = network.last_written.where("changed")
        messages = gather(network.send(senders), heard="sum(value)")
        joined_df = outer_join_by_id(*network.addressed(state, senders, messages))
        assert_same_rows(joined_df.select("id"), zip(regrouped))
        assert (
            "Exchange" in physical_plan(bind_to_session(joined_df, network.session))
        ) == (hot_rows == 50)
        update_exprs = (
            "value + coalesce(heard, 0) AS value",
            "heard IS NOT NULL AS changed",
        )
        state = network.amend(joined_df.selectExpr("id", *update_exprs)).rows
    assert_same_rows(state.drop("changed"), enumerate([1, 1, 2] + [1] * 47))


def test_scratch_tables_stay_in_shared_dir_until_scope_exits(spark):
    outer_df = scratch.stage(spark.range(1))
    with scratch.scratch_scope():
        inner_dir = get_input_dir(scratch.stage(spark.range(1)))
        assert (
            inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert not inner_dir.exists() and outer_df.count() == 1


def test_save_and_clean_up_keeps_only_result_until_outer_scope_exits(spark):
    staged_dfs = []

    def compute():
        staged_dfs.append(scratch.stage(spark.range(3)))
        return staged_dfs[0]

    with scratch.scratch_scope():
        result = scratch.save_and_clean_up(compute).rows
        assert result.count() == 3 and not get_input_dir(staged_dfs[0]).exists()
    assert not get_input_dir(result).exists()


def test_metrics_are_computed_from_saved_rows_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_PATIENCE_SECONDS", 0)
    assert scratch.save(spark.range(4), total="sum(id)").metrics == {"total": 6}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


def test_lookups_and_filters_are_pushed_down(spark, sample):
    graph = load_film_graph(spark, sample)
    edges = graph.E(["CONNECTS_TO:Person:1", "CONNECTS_TO:Person:2"])
    assert "In(link_id, [1,2])" in physical_plan(edges.rows)
    plan = physical_plan(graph.V().has("age", 30.0).id().rows)
    assert "EqualTo(age,30)" in plan and "movies" not in plan
    assert "ReadSchema: struct<person_id:bigint,age:int>" in plan


def test_pattern_scans_each_table_once_with_pushdown_and_column_pruning(spark, sample):
    plan = physical_plan(JOBS["pattern_chain"](spark, sample))
    assert len(re.findall("ReadSchema", plan)) == 6
    assert (
        "EqualTo(c_mktsegment,BUILDING)" in plan
        and "LessThanOrEqual(p_size,25)" in plan
    )
    assert not re.search("l_discount|c_name|o_totalprice", plan)


def test_hop_on_bucketed_graph_needs_no_shuffle(spark, tiny):
    spark.sql("CREATE DATABASE bucketed")
    bucketed_graph = write_bucketed(tiny, "bucketed", buckets=4)

    def hop(graph):
        return (
            graph.V(labels=["Person"])
            .keep(who="name")
            .out_e("KNOWS")
            .project("who", "id")
        )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" in physical_plan(hop(tiny))
        assert "Exchange" not in physical_plan(hop(bucketed_graph))
        assert_same_rows(hop(bucketed_graph), hop(tiny).collect())
    assert_same_rows(bucketed_graph.edges(), tiny.edges().collect())
    assert_same_rows(bucketed_graph.vertices(), tiny.vertices().collect())


def test_top_edges_applies_partial_limit_before_shuffle(spark, sample):
    assert ", 3, Partial" in physical_plan(JOBS["top_edges_per_vertex"](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.endswith((".patterns", ".aggregates"))
    ],
)
def test_pattern_and_aggregate_jobs_use_equi_joins_and_no_python_udfs(
    spark, sample, name
):
    plan = physical_plan(JOBS[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    assert bool(re.search("synopsis|profile", plan)) == (name == "path_records")


@pytest.mark.parametrize("name", ["vertices_by_ids", "edges_by_ids"])
def test_id_lookups_use_typed_join_keys(spark, sample, name):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(JOBS[name](spark, sample))
    # Spark plans mark 64-bit integer columns with an L suffix.
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys and not any(
        re.search(r"#\d+\b(?!L)", keys) for keys in shuffle_keys
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(1600, "BroadcastHashJoin"), (1599, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, bound, join):
    settings = {
        BROADCAST_BYTES_SETTING: bound,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with scoped_settings(spark, settings):
        join_side = broadcast_if_small(spark.range(100))
        assert join in physical_plan(spark.range(9).join(join_side.rows, "id"))
