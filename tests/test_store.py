from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from edgewise import Store
from tests.helpers import assert_same_rows, column


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    with Store(spark, tmp_path).commit() as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), Store(spark, tmp_path).commit() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("more", spark.range(5))
        txn.notes["done"] = True
        raise InterruptedError
    store = Store(spark, tmp_path)
    assert column(store.read("numbers")) == [0, 1]
    assert "more" not in store and store.notes == {}


def test_replaced_table_is_marked_superseded_but_not_deleted(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as txn:
        txn.replace("numbers", spark.range(2))
    old_paths = store.paths("numbers")
    with store.commit() as txn:
        txn.replace("numbers", spark.range(1))
    assert column(store.read("numbers")) == [0]
    assert store.superseded() == old_paths and Path(old_paths[0]).exists()


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(1, 20):
        with Store(spark, tmp_path).commit() as txn:
            txn.notes["count"] = txn.notes.get("count", 0) + 1
        assert Store(spark, tmp_path).notes == {"count": version}


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.commit():
        pass
    with pytest.raises(FileExistsError), second_writer.commit():
        pass


def test_rows_are_merged_on_read_and_periodically_compacted(spark):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    store = Store(spark)
    for _ in range(10):
        with store.commit() as txn:
            txn.merge(
                "totals", spark.range(2).selectExpr("id", "id + 1 AS n"), sum_by_id
            )
    assert_same_rows(store.read("totals", sum_by_id), [(0, 10), (1, 20)])
    assert len(store.paths("totals")) == 3


def test_split_writes_multiple_tables_in_one_pass(spark):
    store = Store(spark)
    columns_by_table = {"even": ["id"], "odd": ["id", "half"], "unused": ["half"]}
    with store.commit() as txn:
        df = spark.range(4).selectExpr("id", "id div 2 AS half")
        txn.split(df, expr("if(id % 2 = 0, 'even', 'odd')"), columns_by_table)
    assert_same_rows(store.read("even"), [(0,), (2,)])
    assert_same_rows(store.read("odd"), [(1, 0), (3, 1)])
    assert store.read("unused").collect() == []
