"""Test that range queries on a Z-ordered store match the source table and use data skipping."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import bit_xor, count, xxhash64

from edgewise import Store
from edgewise.jobs.assets import range_search_store
from edgewise.operators.range_store import ValueRange, PartitionLayout, RangeStore
from edgewise.session import scoped_settings
from tests.helpers import assert_same_rows, read_json_lines, collect_operator_row_counts

ROW_COUNT = 200_000
# Each range matches about 1% of the rows and is paired with the equivalent SQL predicate.
SELECTIVE_FILTERS = {
    "amount": (ValueRange(20_000, 25_000), "amount BETWEEN 20000 AND 25000"),
    "score": (
        ValueRange(0.99, None, include_low=False),
        "score > 0.99D AND NOT isnan(score)",
    ),
    "opened": (
        ValueRange(date(2021, 3, 14), datetime(2021, 3, 24, 2, 30), include_high=False),
        "opened >= TIMESTAMP_NTZ '2021-03-14' AND opened < TIMESTAMP_NTZ '2021-03-24 02:30:00'",
    ),
}


@pytest.fixture(scope="module")
def table(spark):
    """Build a table of independent properties covering heavy skew, nulls and extreme values."""
    a, b, c = (f"(pmod(xxhash64({seed}, id), 1000000) / 1e6)" for seed in range(3))
    return spark.range(ROW_COUNT).selectExpr(
        "id AS key",
        f"if(id % 50 > 1, bigint(exp(20 * {a})), if(id % 2 = 0, NULL, {2**63 - 1}L)) AS amount",
        f"CASE id % 997 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') ELSE {b} END AS score",
        f"TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1000 DAYS * {c} AS opened",
        "hex(hash(id)) AS row",
    )


@pytest.fixture(scope="module")
def stored(spark, table, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("ranges")
    layout = PartitionLayout(3200, 1, row_group_bytes=16_000)
    RangeStore(Store(spark, store_dir)).write(
        table, "key", list(SELECTIVE_FILTERS), layout
    )
    return RangeStore(Store(spark, store_dir))


def test_round_trip_preserves_rows_and_schema(table, stored):
    count_and_checksum = count("*"), bit_xor(xxhash64(*table.columns))
    assert (
        stored.read().agg(*count_and_checksum).first()
        == table.agg(*count_and_checksum).first()
    )
    assert stored.read().dtypes == table.dtypes


@pytest.mark.parametrize("name", SELECTIVE_FILTERS)
def test_range_filter_on_any_property_skips_partitions_and_row_groups(
    spark, table, stored, name
):
    value_range, predicate = SELECTIVE_FILTERS[name]
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with scoped_settings(spark, settings):
        result = stored.search({name: value_range})
        rows_scanned = dict(collect_operator_row_counts(result.rows))["Scan parquet"]
    assert_same_rows(result.rows, table.where(predicate).collect())
    assert (
        result.parts_read == len(result.rows.inputFiles())
        and result.parts_skipped >= 25
    )
    assert rows_scanned < 0.75 * spark.read.parquet(*result.rows.inputFiles()).count()
    assert rows_scanned < 0.3 * ROW_COUNT


def test_search_handles_combined_ranges_and_empty_results(table, stored):
    ranges = {
        "amount": ValueRange(None, 5),
        "score": ValueRange(0, 0.1),
        "row": ValueRange("8"),
    }
    result = stored.search(ranges)
    expected = table.where("amount <= 5 AND score <= 0.1 AND row >= '8'").collect()
    assert_same_rows(result.rows, expected)
    assert expected and result.parts_read < 16
    empty_result = stored.search({"amount": ValueRange(high=-1)})
    assert empty_result.parts_read == 0 and empty_result.rows.columns == table.columns
    assert empty_result.rows.isEmpty()


def test_z_order_supports_string_and_low_cardinality_columns(spark, table):
    df = table.selectExpr("key", "row", "key % 2 = 0 AS even", "date(opened) AS day")
    store = RangeStore(Store(spark))
    store.write(df.where("key < 5000"), "key", ["row", "even", "day"])
    ranges = {
        "row": ValueRange("A", "B"),
        "even": ValueRange(True),
        "day": SELECTIVE_FILTERS["opened"][0],
    }
    assert all(store.search({name: ranges[name]}).parts_skipped >= 8 for name in ranges)
    assert store.search({"even": ValueRange(True)}).rows.count() == 2500


def test_job_reports_partitions_read_per_filter(spark, data_dir, tmp_path):
    range_search_store(spark, data_dir / "sf0.01", tmp_path)
    store = Store(spark, tmp_path)
    file_count = len(store.read("vertices").inputFiles())
    report = {
        record.pop("filter_name"): record for record in read_json_lines(store, "report")
    }
    assert all(
        sum(record.values()) == file_count and record["parts_skipped"]
        for record in report.values()
    )
    assert report["all"]["parts_read"] < report["opened"]["parts_read"]
