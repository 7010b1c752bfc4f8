"""Test the input scans and results of the monthly link merge using synthetic links."""

from datetime import datetime
from pathlib import Path

import pytest

from edgewise.operators.pair_totals import merge_by_month, read_pairs
from edgewise.plans.scratch import get_shared_dir
from edgewise.sources.films import FILM_SCHEMAS
from edgewise.sources.store import Store
from edgewise.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.test_streams import fail_at_commit


def link(key, month, src=1, dst=2, weight=1, channel=None, created_at=None):
    return key, src, dst, weight, channel, created_at, datetime(2025, month, 1)


def links(spark, rows):
    return create_local_df(spark, rows, FILM_SCHEMAS["links"])


def test_links_are_scanned_at_most_twice_regardless_of_pending_months(spark, tmp_path):
    def count_scans(num_months):
        links_df = links(
            spark, [link(month, month) for month in range(1, num_months + 1)]
        )
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        merge_by_month(
            Store(spark, tmp_path),
            links_df.coalesce(1).mapInArrow(count_rows, links_df.schema),
        )
        return rows_read.value / num_months

    assert [count_scans(3), count_scans(3), count_scans(4)] == [2, 1, 2]
    store = Store(spark, tmp_path)
    assert store.version == read_pairs(store).first().link_count == 4


def test_ids_count_only_in_first_month_and_null_ids_in_every_month(spark, tmp_path):
    created_at = datetime(2024, 12, 31)
    duplicate_id_rows = [
        link(5, 1),
        link(5, 1),
        link(5, 1, weight=10),
        link(5, 2, weight=100),
    ]
    null_id_rows = [link(None, month, src=3) for month in (1, 1, 2, 3)]
    other_rows = [
        link(1, 2, 4, 4, None, "", created_at),
        link(2, 2, src=None),
        link(3, 4, dst=None),
    ]
    store = Store(spark, tmp_path)
    merge_by_month(store, links(spark, duplicate_id_rows + null_id_rows + other_rows))
    null_timestamp_pairs = [
        (1, 2, 2, 11, None, None, None),
        (3, 2, 3, 3, None, None, None),
    ]
    assert_same_rows(
        read_pairs(store),
        [*null_timestamp_pairs, (4, 4, 1, 0, created_at, created_at, "")],
    )
    assert list(store.notes["months"]) == ["2025-01-01", "2025-02-01", "2025-03-01"]


def test_empty_input_produces_empty_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    merge_by_month(store, links(spark, []))
    assert not read_pairs(store).collect()


def test_interrupted_merge_leaves_no_staged_files_in_shared_dir(
    spark, tmp_path, monkeypatch
):
    shared_dir = Path(get_shared_dir(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    fail_at_commit(monkeypatch, 1, committed=False)
    with pytest.raises(InterruptedError):
        merge_by_month(Store(spark, tmp_path), links(spark, [link(1, 1), link(2, 2)]))
    assert set(shared_dir.rglob("*.parquet")) <= files_before
