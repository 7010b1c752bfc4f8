"""Helpers for running Python functions in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewise.plans.frames import quoted
from edgewise.session import get_parallelism

_SLICE_SIZE = 1 << 20

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def declared(df: DataFrame, *names: str) -> str:
    """Return the DDL for the named columns, to pass them through to an output schema."""
    return ", ".join(
        f"{quoted(n)} {df.schema[n].dataType.simpleString()}" for n in names
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    heavy: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of rows to produce the columns of ``schema``.

    Each slice holds about a million bytes or list elements of the column named by ``heavy``. Rows
    are never split across slices.
    """
    build_table = _make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, heavy):
                yield from build_table(func(batch_slice)).to_batches()

    return df.mapInArrow(process_partition, schema)


def measure_texts(text_col: Column, func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Compute a number for each text, one slice at a time. Other columns stay in the JVM."""

    def measure_batch(values: pa.Array) -> pa.Array:
        slices = _iter_slices(pa.record_batch([values], ["text"]), "text")
        return pa.array(
            np.concatenate([np.empty(0), *(func(batch["text"]) for batch in slices)])
        )

    # Spark would inline a deterministic UDF into filters on its result and evaluate it again.
    return arrow_udf(measure_batch, "double").asNondeterministic()(text_col)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.Table], Sequence],
    schema: str,
    rows_per_shard: int,
) -> DataFrame:
    """Apply ``func`` to each shard to produce the columns of ``schema``.

    Each shard has about ``rows_per_shard`` rows. Rows with the same ``route`` always go to the same
    shard, so the caller must limit the number of rows per ``route``.
    """
    build_table = _make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, rows_per_shard):
            yield from build_table(func(shard)).to_batches()

    partitioned = df.repartition(get_parallelism(df.sparkSession), "route")
    return partitioned.sortWithinPartitions("route").mapInArrow(
        process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to the columns of ``schema``. The caller must limit the group size."""
    build_table = _make_table_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_table(func(group))

    # The compute cost per byte is high, so stop Spark from coalescing small partitions.
    partitioned = df.repartition(get_parallelism(df.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(process_group, schema)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that caches ``factory(*data)`` on each worker.

    The values must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list column."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _make_table_builder(schema: str) -> Callable[[Sequence], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(list(columns), schema=arrow_schema)


def _iter_slices(batch: pa.RecordBatch, heavy: str) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_list(batch[heavy].type)
        else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(batch[heavy]).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // _SLICE_SIZE, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], rows_per_shard: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) > rows_per_shard:
            shard_keys = table["route"].to_numpy()
            end = np.searchsorted(shard_keys, shard_keys[rows_per_shard - 1], "right")
            if end == len(table):
                break
            yield table.slice(0, end)
            table = table.slice(end)
        buffer = table.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
