"""Intermediate tables in shared storage that truncate lineage and survive executor loss.

Saved data is deleted when it is released, when its ``scratch_scope`` exits, or at the latest when
the application ends. Only directories created by this module in the same run are ever deleted.
"""

from __future__ import annotations

import tempfile
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from edgewise.session import bind_to_session, clone_session
from edgewise.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN = f"edgewise-{uuid4().hex}"
_PATIENCE_SECONDS = 30
_SAVED_IN_SCOPE: ContextVar[list[SavedFrame]] = ContextVar("saved_in_scope")

# Concurrent file writers let a task skip sorting its rows by output partition.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_app_dir(spark, tempfile.mkdtemp(prefix="edgewise-"))
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path whose contents are deleted when the application ends."""
    run_dir = _create_app_dir(spark, f"{get_shared_dir(spark)}/{_RUN}")
    return f"{run_dir}/{uuid4().hex}"


def _create_app_dir(spark: SparkSession, path: str) -> str:
    location = Location(spark, path)
    location.make_folder()
    location.file_system.deleteOnExit(location.hadoop_path)
    return path


@dataclass(frozen=True)
class SavedFrame:
    """A DataFrame saved to the shared directory by this run, with metrics from the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    _made: Location

    def __post_init__(self) -> None:
        self._made.file_system.deleteOnExit(self._made.hadoop_path)
        _SAVED_IN_SCOPE.get([]).append(self)

    def release(self) -> None:
        """Delete the saved files. ``rows`` must not be read afterwards."""
        if self._made.file_system.cancelDeleteOnExit(self._made.hadoop_path):
            self._made.file_system.delete(self._made.hadoop_path, True)

    def succeeded_by(self, rows: DataFrame, **metrics: str) -> SavedFrame:
        """Save a DataFrame derived from this one, then release this one."""
        successor = save(rows, **metrics)
        self.release()
        return successor


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release everything saved in the block on exit, for streams and other long-lived sessions."""
    token = _SAVED_IN_SCOPE.set([])
    try:
        yield
    finally:
        for saved in _SAVED_IN_SCOPE.get():
            saved.release()
        _SAVED_IN_SCOPE.reset(token)


def save(rows: DataFrame, **metrics: str) -> SavedFrame:
    """Write rows as a Parquet table, computing the named SQL aggregates in the same pass.

    Spark knows a written table's actual size, and can prune its columns and row groups.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)

    def write(observed: DataFrame) -> DataFrame:
        observed.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return SavedFrame(*write_with_metrics(rows, write, metrics), Location(spark, path))


def save_partitions(
    rows: DataFrame, column: str, values: Sequence[str]
) -> dict[str, SavedFrame]:
    """Save one partition per given value of ``column`` in a single pass, dropping that column.

    The values are used in paths, so they must be path-safe strings, such as numbers or dates.
    """
    spark = rows.sparkSession
    base_path = new_scratch_path(spark)
    schema = rows.drop(column).schema
    filtered = rows.where(col(column).isin(*values))
    writer = bind_to_session(filtered, clone_session(spark, _UNSORTED_WRITE)).write
    writer.partitionBy(column).parquet(base_path)
    partitions = {}
    for value in values:
        path = f"{base_path}/{column}={value}"
        location = Location(spark, path)
        location.make_folder()
        partitions[value] = SavedFrame(
            spark.read.schema(schema).parquet(path), {}, location
        )
    return partitions


def save_and_clean_up(compute: Callable[[], DataFrame]) -> SavedFrame:
    """Save the result of ``compute`` and release any intermediate data that it saved."""
    with scratch_scope():
        result = save(compute())
        _SAVED_IN_SCOPE.get().pop()
    _SAVED_IN_SCOPE.get([]).append(result)
    return result


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows once, for a plan that reads them several times."""
    return save(rows).rows


def checkpoint(rows: DataFrame, **metrics: str) -> SavedFrame:
    """Like ``save``, but write a reliable checkpoint, which preserves partitioning."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed, metric_values = write_with_metrics(
        rows, lambda observed: observed.checkpoint(), metrics
    )
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    return SavedFrame(checkpointed, metric_values, Location(spark, path))


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], metrics: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the DataFrame read back by ``write`` and the SQL aggregates observed while it ran."""
    if not metrics:
        return write(rows), {}
    metric_columns = [
        expr(f"{aggregate} AS `{name}`") for name, aggregate in metrics.items()
    ]
    observation = Observation()
    written = write(rows.observe(observation, *metric_columns))
    # Observed metrics arrive in a listener event, which an overloaded application may drop.
    future = observation._jo.future()
    deadline = time.monotonic() + _PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return written, observation.get
        time.sleep(0.002)
    return written, written.agg(*metric_columns).first().asDict()
