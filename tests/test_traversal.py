from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from edgewise.plans.ordering import skip_rows
from edgewise.session import scoped_settings
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows, column
from tests.tiny_graph import LARGE_INT, JOINED_AT


def people(*keys):
    return sorted(f"Person:{key}" for key in keys)


def test_id_lookup_requires_exact_string_match(spark, tiny):
    ids = [
        "Person:1",
        "Person:1",
        "City:1",
        "Person:02",
        "person:3",
        "Person:" + "9" * 19,
        None,
    ]
    expected = ["City:1", "Person:1"]
    assert column(tiny.V(ids).id()) == expected
    assert (
        column(tiny.V(create_local_df(spark, zip(ids), "id string")).id()) == expected
    )
    assert column(tiny.E(["KNOWS:Person:16", "KNOWS:Person:17"]).id()) == [
        "KNOWS:Person:16"
    ]


@pytest.mark.parametrize("ids", [[], "Person:1"])
def test_ambiguous_ids_are_rejected(tiny, ids):
    with pytest.raises(ValueError):
        tiny.V(ids)


@pytest.mark.parametrize(
    ("name", "value", "keys"),
    [
        ("name", "Ada", [1, 5]),
        ("name", "ada", []),
        ("tags", "a", [1]),
        ("tags", 1, []),
        ("age", 30.0, [1, 5]),
        ("age", 30.5, []),
        ("age", "30", []),
        ("age", float("nan"), []),
        ("age", 2**70, []),
        ("age", LARGE_INT, [4]),
        ("age", float(LARGE_INT), []),
        ("score", 7, [1]),
        ("active", True, [1, 4]),
        ("active", 1, []),
        ("joined", JOINED_AT, [1]),
        ("joined", JOINED_AT + timedelta(hours=1), []),
        ("colour", "red", []),
    ],
)
def test_has_compares_by_value_and_never_casts(tiny, name, value, keys):
    assert column(tiny.V().has(name, value).id()) == people(*keys)


def test_filters_on_labels_and_missing_properties(tiny):
    assert column(tiny.V().has_label("Person").has_not("name").id()) == people(4)
    assert column(tiny.V().has_key("score").id()) == people(1, 2, 4)
    assert column(tiny.V().has_label("Studio").out().values("name")) == []
    with pytest.raises(ValueError):
        tiny.V().has("name", None)


def test_values_skips_missing_properties_and_explodes_arrays(tiny):
    assert column(tiny.V().values("tags")) == ["a", "a", "b", "b"]
    assert column(tiny.V().values("colour")) == []
    assert_same_rows(tiny.V().group_count(), [("Person", 5), ("City", 3)])
    assert_same_rows(
        tiny.E().group_count("since"), [(2020, 4), (2021, 1), (2022, 1), (2023, 1)]
    )


def test_properties_are_listed_with_their_types(tiny):
    assert_same_rows(
        tiny.V(["Person:1"]).properties().rows.drop("id"),
        [
            ("name", "string", "Ada", None),
            ("age", "integer", "30", None),
            *(("tags", "string", tag, None) for tag in "aba"),
            ("score", "double", None, 7.0),
            ("joined", "timestamp", "2024-03-10T02:30:00.123Z", None),
            ("active", "boolean", "true", None),
        ],
    )
    assert column(tiny.V().properties("tags").count()) == [4]
    assert column(tiny.E(labels=["LIVES_IN"]).properties().count()) == [0]


def test_elements_returns_vertex_and_edge_records(tiny):
    assert_same_rows(
        tiny.V(["Person:4"]).elements("age"), [("Person:4", ["Person"], (LARGE_INT,))]
    )
    edge_df = tiny.E(["KNOWS:Person:16"]).elements()
    assert edge_df.columns == ["id", "type", "startNodeId", "endNodeId", "properties"]
    assert_same_rows(
        edge_df, [("KNOWS:Person:16", "KNOWS", "Person:2", "Person:99", (2020,))]
    )


def test_hops_keep_parallel_edges_and_drop_dangling_edges(tiny):
    assert column(tiny.V(["Person:1"]).out("KNOWS").id()) == people(2, 2, 2)
    assert column(tiny.V(["Person:2"]).out().id()) == ["City:1", "Person:3"]
    assert column(tiny.V(["Person:4"]).both().id()) == people(3, 4, 4)
    assert column(tiny.V(["Person:2"]).out_e("KNOWS").count()) == [2]
    assert column(tiny.E(["KNOWS:Person:16"]).both_v().id()) == people(2)


def test_vertices_with_same_key_and_different_labels_are_distinct(tiny):
    assert column(tiny.V(["City:1"]).in_().id()) == people(1, 2)
    assert column(tiny.V(["City:1"]).out().id()) == []


def test_repeat_union_and_dedup(tiny):
    start = tiny.V(["Person:2"])
    assert column(start.repeat(lambda t: t.out("KNOWS"), 2).id()) == people(1, 4)
    assert column(start.repeat(lambda t: t.out("KNOWS"), 2, emit=True).id()) == people(
        1, 3, 4
    )
    assert column(start.in_().union(start, start).dedup().id()) == people(1, 2)


def test_dedup_ignores_traversal_path(tiny):
    assert column(tiny.V(["Person:4"]).both_e("KNOWS").dedup().count()) == [2]
    assert column(tiny.V().keep(origin="id").out("LIVES_IN").dedup().id()) == [
        "City:1",
        "City:2",
    ]


def test_keep_propagates_columns_to_later_steps(tiny):
    home_cities = tiny.V().keep(resident="name").out("LIVES_IN")
    first_residents = home_cities.group("name", first="min(resident)")
    assert_same_rows(first_residents, [("Oslo", "Ada"), ("Rome", "Cy 'o")])
    with pytest.raises(ValueError, match="since"):
        tiny.V().keep(since="age")
    with pytest.raises(ValueError, match="same name"):
        home_cities.project("name", name="resident")


def test_limit_order_by_and_first(tiny):
    assert column(tiny.V().limit(3).count()) == [3]
    assert column(tiny.V().limit(0).count()) == [0]
    page = tiny.V().values("name").dedup().order_by(desc("value")).skip(1).limit(2)
    assert [row.value for row in page] == ["Rome", "Oslo"]
    assert tiny.V().order_by("id").first().id == "City:1"
    assert tiny.V().has("name", "Nobody").first() is None


def test_aggregations(tiny):
    years = tiny.V(["Person:3"]).out_e().values("since")
    aggregates = (years.sum(), years.min(), years.max(), years.mean())
    assert [column(result) for result in aggregates] == [
        [4042],
        [2020],
        [2022],
        [2021.0],
    ]


def test_fold_collects_values_grouped_by_keep_columns(tiny):
    tags = tiny.V().keep(town="name").in_("LIVES_IN").values("tags")
    assert_same_rows(tags.fold(), [("Oslo", ["a", "a", "b"])])
    with pytest.raises(ValueError):
        tiny.V().values("tags").fold()


def test_explain_prints_steps_and_physical_plan(tiny, capsys):
    tiny.V().has("age", 30).out("KNOWS").limit(2).explain()
    output = capsys.readouterr().out
    assert output.startswith(
        "g.V().has('age', 30).out('KNOWS').limit(2)\n== Physical Plan =="
    )


def test_properties_supports_chained_steps(tiny):
    properties = tiny.V(["Person:1", "Person:4"]).properties()
    assert column(properties.limit(3).count()) == [3]
    assert column(properties.has_key("score").value()) == ["2.5", "7.0"]
    assert_same_rows(
        properties.has_key("tags", "name").key().group_count(),
        [("tags", 4), ("name", 1)],
    )
    assert column(properties.has_key("tags").dedup().value()) == ["a", "b", "b"]


def test_counts_support_chained_steps(tiny):
    name_counts = tiny.V().group_count("name")
    assert column(name_counts.count()) == [6] and column(
        name_counts.count().count()
    ) == [1]
    assert name_counts.where("count > 1").limit(5).first() == ("Ada", 2)


@pytest.mark.parametrize("count", [0, 1, 3, 1000])
def test_skip_without_limit_returns_remaining_rows_in_order(tiny, count):
    names = tiny.V().values("name")
    sorted_names = names.union(names).order_by(desc("value"))
    assert list(sorted_names.skip(count)) == list(sorted_names)[count:]
    assert (
        list(sorted_names.skip(1).skip(count).limit(2))
        == list(sorted_names)[count + 1 : count + 3]
    )


def test_skipped_rows_are_excluded_from_later_steps(tiny):
    sorted_people = tiny.V().has_label("Person").order_by("key")
    remaining_people = sorted_people.where(col("key") >= list(sorted_people)[2].key)
    expected = remaining_people.out("KNOWS").project("id").collect()
    assert_same_rows(sorted_people.skip(2).out("KNOWS").project("id"), expected)
    with pytest.raises(ValueError):
        sorted_people.skip(-1)


def test_pagination_uses_top_k_plan(tiny):
    page_df = tiny.V().order_by("name").skip(2).limit(2).rows
    assert (
        "TakeOrderedAndProject"
        in page_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("count", [249, 250, 251])
def test_skip_distributes_remaining_rows_across_partitions(spark, count):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        remaining_df = skip_rows(spark.range(1000, numPartitions=4), count)
        ids, partition_ids = zip(
            *remaining_df.withColumn("task", spark_partition_id()).collect()
        )
    assert list(ids) == list(range(count, 1000))
    assert max(map(partition_ids.count, set(partition_ids))) < 250
