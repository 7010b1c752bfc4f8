"""Tests for incremental jobs with out-of-order batches and injected commit failures."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgewise import Database, Folder, Store
from edgewise.sources.files import Location
from edgewise.sources.films import FILM_SCHEMAS
from edgewise.streaming import totals
from edgewise.streaming.batches import start_stream
from tests.verify import JOBS, assert_job_output


class FileStreamSimulator:
    """A copy of the edge-case dataset in which one table arrives as out-of-order files."""

    def __init__(self, source_dir, data_dir, table, parts):
        self.folder = shutil.copytree(
            source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.*")
        )
        self._files = data_dir / f"{table}.parquet"
        self._files.mkdir()
        rows = pq.read_table(source_dir / f"{table}.parquet")
        self._waiting = [
            rows.take(list(range(n, len(rows), parts))) for n in range(parts)
        ]

    def deliver(self):
        pq.write_table(
            self._waiting.pop(), self._files / f"{len(self._waiting)}.parquet"
        )

    def verify(self, job_name, result_df):
        assert_job_output(job_name, result_df.columns, result_df.collect(), self.folder)


def fail_at_commit(patch, commit_number, committed):
    """Fail the nth store commit, after it takes effect if `committed` and before it otherwise."""
    original_create = Location.create
    commit_counter = iter(range(1, 1000))

    def failing_create(location, text):
        if next(commit_counter) != commit_number:
            return original_create(location, text)
        if committed:
            original_create(location, text)
        raise InterruptedError

    patch.setattr(Location, "create", failing_create)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_commit_failures(spark, odd_dir, tmp_path, name):
    table = "person_changes" if name == "stream_person_history" else "links"
    simulator = FileStreamSimulator(odd_dir, tmp_path / "tables", table, parts=3)

    def run_job():
        tables = Folder(spark, str(simulator.folder), maxFilesPerTrigger="1")
        return JOBS[name](spark, tables, tmp_path / "output")

    simulator.deliver()
    simulator.verify(name, run_job())
    simulator.deliver()
    simulator.deliver()
    for committed in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            fail_at_commit(patch, 1, committed)
            run_job()
    simulator.verify(name, run_job())


def test_running_stream_processes_database_table_appends(spark, odd_dir):
    spark.sql("CREATE DATABASE live")
    links_df = Folder(spark, str(odd_dir))["links"]
    links_df.where("link_id % 2 = 0").write.saveAsTable("live.links")
    store = Store(spark)
    stream_df = (
        Database(spark, "live").replacing().stream("links", FILM_SCHEMAS["links"])
    )
    query = start_stream(stream_df, store, totals.update_degrees)
    try:
        query.processAllAvailable()
        links_df.write.insertInto("live.links")
        query.processAllAvailable()
    finally:
        query.stop()
    degrees_df = totals.read_degrees(store)
    assert_job_output(
        "stream_vertex_degrees", degrees_df.columns, degrees_df.collect(), odd_dir
    )


def test_change_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    tables = Folder(spark, str(odd_dir))
    changes_df = tables["person_changes"]
    is_delete = "change_type <=> 'delete'"
    for batch_df in (
        changes_df.where(is_delete),
        changes_df.where(f"NOT {is_delete}"),
        changes_df,
    ):
        batch_tables = tables.replacing(person_changes=batch_df)
        result_df = JOBS["merge_person_changes"](spark, batch_tables, tmp_path)
    assert_job_output(
        "merge_person_changes", result_df.columns, result_df.collect(), odd_dir
    )
    quarantined_rows = Store(spark, tmp_path).read("quarantine").collect()
    assert len(quarantined_rows) == len({row.change_id for row in quarantined_rows})
    reasons = {row.reason for row in quarantined_rows}
    assert reasons == {"missing_key", "missing_time", "unknown_change_type"}


def test_link_pair_merge_resumes_from_first_unmerged_month(spark, odd_dir, tmp_path):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "tables", "links", parts=2)

    def run_job():
        return JOBS["merge_link_pairs"](spark, simulator.folder, tmp_path / "output")

    simulator.deliver()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit(patch, 2, committed=False)
        run_job()
    for _ in range(2):
        simulator.verify("merge_link_pairs", run_job())
        store = Store(spark, tmp_path / "output")
        assert store.version == len(store.notes["months"]) == 3
    simulator.deliver()
    simulator.verify("merge_link_pairs", run_job())
