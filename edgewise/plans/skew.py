"""Hot key detection, and skew-safe joins and rankings that spread a hot key across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from edgewise.plans.frames import quoted
from edgewise.plans.scratch import save
from edgewise.session import bind_to_session, clone_session, get_parallelism
from edgewise.sources.tables import create_local_df

HOT_ROWS_SETTING = "spark.edgewise.hotKeyRows"
SALT = "_salt"

_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_DEFAULT_HOT_ROWS = 100_000
_HOT_KEYS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 200
_BLOCK_ROWS = 400
_BLOCKS_PER_TASK = 8
_PARTS_PER_HOT_KEY = 4

# Rows per aggregation task: enough to justify starting it, but few enough to fit in memory.
_FEWEST_TASK_ROWS = 40_000
_MOST_TASK_ROWS = 400_000


def hot_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is hot and worth spreading across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> DataFrame | None:
    """Return the most frequent keys estimated to exceed ``above`` rows, or None if there are none.

    The result has the key columns and ``_rows``, a count estimated by sampling. It is safe to
    broadcast: it is limited to four keys per task, and any key beyond that limit has less than a
    quarter of an average task's rows. Use it only to distribute work; it must never affect results.
    """
    spark = rows.sparkSession
    above = hot_rows(spark) if above is None else above
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max(above, 1))
    top_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(expr(f"bigint(count(1) / {fraction}D) AS _rows"))
        .where(f"_rows > {above}")
        .orderBy(desc("_rows"))
        .limit(_HOT_KEYS_PER_TASK * get_parallelism(spark))
    )
    collected = top_keys.collect()
    return create_local_df(spark, collected, top_keys.schema) if collected else None


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to aggregate the given number of rows.

    Adaptive query execution (AQE) would use their compressed size, but a hash table is far larger.
    """
    parallel_tasks = min(get_parallelism(spark), ceil(rows / _FEWEST_TASK_ROWS))
    return max(1, parallel_tasks, ceil(rows / _MOST_TASK_ROWS))


def with_sized_shuffles(rows: DataFrame, count: int) -> DataFrame:
    """Bind a large DataFrame for writing to a session with shuffles sized for ``count`` rows."""
    spark = rows.sparkSession
    if count <= _MOST_TASK_ROWS:
        return rows
    settings = {
        "spark.sql.shuffle.partitions": max(
            get_parallelism(spark), estimate_task_count(spark, count)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return bind_to_session(rows, clone_session(spark, settings))


def with_half_size_partitions(rows: DataFrame) -> DataFrame:
    """Bind a DataFrame for writing to a session with half-size shuffle partitions.

    Use this for tasks whose memory use far exceeds their input size, which AQE cannot detect:
    those that both aggregate and join their rows, or that widen them.
    """
    spark = rows.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    advisory_bytes = java_utils.byteStringAsBytes(
        spark.conf.get(_PARTITION_BYTES_SETTING)
    )
    settings = {
        "spark.sql.shuffle.partitions": 2
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _PARTITION_BYTES_SETTING: ceil(advisory_bytes / 2),
    }
    return bind_to_session(rows, clone_session(spark, settings))


class SaltedKeys(NamedTuple):
    """The hot values of a key column, and the number of salt buckets (``parts``) for each."""

    keys: frozenset = frozenset()
    parts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> SaltedKeys:
        """Find a column's hot keys and choose the number of salt buckets."""
        spark = rows.sparkSession
        hot_keys = find_hot_keys(rows, [key])
        if hot_keys is None:
            return cls()
        keys, row_counts = zip(*hot_keys.collect())
        bucket_count = ceil(
            _PARTS_PER_HOT_KEY * max(row_counts) / max(hot_rows(spark), 1)
        )
        return cls(
            frozenset(keys),
            min(bucket_count, _BLOCKS_PER_TASK * get_parallelism(spark)),
        )

    def deal(
        self, rows: DataFrame, count: int, key: str, by: Sequence[str]
    ) -> DataFrame:
        """Repartition about ``count`` rows by key and ``SALT``, hashing ``by`` to salt hot keys."""
        return self._salted(rows, key, by).repartition(
            estimate_task_count(rows.sparkSession, count), key, SALT
        )

    def join(
        self, rows: DataFrame, other: DataFrame, key: str, how: str, by: Sequence[str]
    ) -> DataFrame:
        """Perform a salted inner or left join, replicating a hot key's matches to every bucket.

        AQE splits a partition only when its compressed size is large, by which point sorting it
        takes gigabytes.
        """
        if not self.keys:
            return rows.join(other, key, how)
        replicated = other.withColumn(
            SALT, explode(sequence(lit(0), self._parts_of(key) - 1))
        )
        return self._salted(rows, key, by).join(replicated, [key, SALT], how).drop(SALT)

    def partition(self, rows: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
        """Repartition rows as ``join`` would, adding the ``SALT`` column if there are hot keys.

        Neither grouping by all columns nor the join then requires another shuffle.
        """
        if not self.keys:
            return rows.repartition(key)
        salt = pmod(F.hash(*by), self._parts_of(key))
        return rows.repartition(key, salt).withColumn(SALT, salt)

    def _salted(self, rows: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
        return rows.withColumn(SALT, pmod(F.hash(*by), self._parts_of(key)))

    def _parts_of(self, key: str) -> Column:
        is_hot_key = col(key).isin(sorted(self.keys - {None})) | isnull(key)
        return when(is_hot_key, self.parts).otherwise(1)


def force_shuffle_key(key: str) -> str:
    """Return SQL for a join key that forces a shuffle even if rows are already partitioned by it.

    AQE splits a skewed join only if both sides come directly from a shuffle.
    """
    return f"greatest({key}, {key})"


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame already grouped or joined by the same key."""
    keys = [on] if isinstance(on, str) else on
    return rows.join(
        other.withColumns({k: expr(force_shuffle_key(quoted(k))) for k in keys}),
        on,
        how,
    )


class SkewGrid(NamedTuple):
    """Grid dimensions (``_rows``, ``_columns``) per hot key. ``blocks`` is None without skew."""

    blocks: DataFrame | None


def block_count_sql(spark: SparkSession, rows: str) -> str:
    """Return SQL for the number of blocks along one grid axis, given a key's row count."""
    return f"int(least(ceil({rows} / {_BLOCK_ROWS}), {_BLOCKS_PER_TASK * get_parallelism(spark)}))"


def grid_join(
    left: DataFrame, right: DataFrame, on: str | list[str], grid: SkewGrid | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each hot key into a grid of blocks.

    AQE is not sufficient here, as it sees the size of a join's input but not of its output.
    Unless a grid is given, both sides are read twice, first to count their keys. Rows are assigned
    to blocks by hashing their ``SALT`` column, which the join drops, or all columns if it is absent.
    """
    keys = [on] if isinstance(on, str) else on
    task_count = get_parallelism(left.sparkSession)
    blocks = (grid or _compute_skew_grid(left, right, keys)).blocks
    if blocks is not None:
        left = _replicate_to_blocks(left, blocks, keys, own="_rows", other="_columns")
        right = _replicate_to_blocks(right, blocks, keys, own="_columns", other="_rows")
        keys = [*keys, "_rows", "_columns"]
    joined = left.repartition(task_count, *keys).join(
        right.repartition(task_count, *keys), keys
    )
    return joined.drop("_rows", "_columns", SALT)


def hub_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Use ``grid_join`` if any key is hot; otherwise let Spark choose the join strategy."""
    grid = _compute_skew_grid(left, right, [on] if isinstance(on, str) else on)
    if grid.blocks is None:
        return left.join(right, on).drop(SALT)
    return grid_join(left, right, on, grid)


def _compute_skew_grid(left: DataFrame, right: DataFrame, keys: list[str]) -> SkewGrid:
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"{block_count_sql(left.sparkSession, 'count_if(_is_left)')} AS _rows"),
        expr(
            f"{block_count_sql(left.sparkSession, 'count_if(NOT _is_left)')} AS _columns"
        ),
    )
    hot_keys = save(block_counts.where("bigint(_rows) * _columns > 1"), keys="count(1)")
    return SkewGrid(hot_keys.rows if hot_keys.metrics["keys"] else None)


def _replicate_to_blocks(
    rows: DataFrame, block_counts: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one block on its ``own`` grid axis and replicate it along the ``other``."""
    hash_columns = [SALT] if SALT in rows.columns else rows.columns
    return (
        rows.join(block_counts, keys, "left")
        .fillna(1, [own, other])
        .withColumn(own, pmod(F.hash(*hash_columns), col(own)))
        .withColumn(other, expr(f"explode(sequence(0, {other} - 1))"))
    )


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of rows that share each row's key (null for a null key)."""
    group_sizes = rows.groupBy(key).agg(F.count("*").alias(name))
    return skew_safe_join(rows, group_sizes, key, "left").select(*rows.columns, name)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Spark applies a constant limit on a row number both before and after the shuffle, so a
    hot group shuffles at most ``count`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= count)
