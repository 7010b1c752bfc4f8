"""Skew-safe ordered scans within groups of any size.

A window sorts each group in a single task, so hot groups are first range-partitioned into slices.
The window runs within each slice, and one summary row per slice propagates its result across
slice boundaries. Without hot groups, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from edgewise.plans.scratch import stage
from edgewise.plans.skew import find_hot_keys
from edgewise.session import get_parallelism


@dataclass(frozen=True)
class RunningTotal:
    """The inclusive cumulative sum of a non-null SQL expression. Defaults to the row number."""

    value: str = "1"

    def within(self, window: WindowSpec) -> Column:
        return F.sum(expr(self.value)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Column) -> Column:
        return F.sum(expr(self.value))

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(_before(slice_window))

    def combine(self, within: Column, across: Column) -> Column:
        return within + coalesce(across, lit(0))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value of a SQL expression among the preceding rows."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return last(expr(self.value), ignorenulls=True).over(_before(window))

    def summary(self, order: Column) -> Column:
        value = expr(self.value)
        return max_by(value, when(value.isNotNull(), order))

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return last(summary_col, ignorenulls=True).over(_before(slice_window))

    def combine(self, within: Column, across: Column) -> Column:
        return coalesce(within, across)


@dataclass(frozen=True)
class NextValue:
    """The value of a non-null SQL expression in the next row."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return lead(expr(self.value)).over(window)

    def summary(self, order: Column) -> Column:
        return min_by(expr(self.value), order)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return lead(summary_col).over(slice_window)

    def combine(self, within: Column, across: Column) -> Column:
        return coalesce(within, across)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_ordered_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_like: DataFrame | None = None,
    **scans: RunningTotal | PreviousValue | NextValue,
) -> DataFrame:
    """Add one column per scan, computed over each group of ``keys`` in ascending ``order``.

    The order columns should be unique within a group. Hot groups are detected by sampling
    ``sized_like``, a cheaper DataFrame with a similar key distribution, or ``rows`` by default.
    """
    hot_keys = find_hot_keys(rows if sized_like is None else sized_like, keys)
    if hot_keys is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    # Wrap the keys in a struct to make the joins null-safe.
    keyed = rows.withColumn("_group", struct(*keys))
    hot_groups = broadcast(hot_keys.select(struct(*keys).alias("_group")))
    unsliced = keyed.join(hot_groups, "_group", "left_anti").withColumn(
        "_slice", lit(-1)
    )
    # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
    sliced = stage(
        keyed.join(hot_groups, "_group", "left_semi")
        .repartitionByRange(get_parallelism(rows.sparkSession), *keys, *order)
        .withColumn("_slice", spark_partition_id())
    )

    # Slices are ranges, so the summary count is at most the number of hot groups plus tasks.
    summaries = sliced.groupBy("_group", "_slice").agg(
        *(scan.summary(struct(*order)).alias(name) for name, scan in scans.items())
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    boundary_values = summaries.select(
        "_group",
        "_slice",
        *(
            scan.across(name, slice_window).alias(f"_across_{name}")
            for name, scan in scans.items()
        ),
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    scan_columns = [
        scan.combine(scan.within(window), col(f"_across_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return (
        unsliced.unionByName(sliced)
        .join(broadcast(boundary_values), ["_group", "_slice"], "left")
        .select(*rows.columns, *scan_columns)
    )


def skip_rows(rows: DataFrame, count: int) -> DataFrame:
    """Skip the first ``count`` rows, preserving order. ``offset`` would run in a single task."""
    # Row ids are consecutive within a partition. Materialize them to keep them stable across reads.
    index_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = stage(rows.withColumns(index_columns))
    slice_stats = indexed.groupBy("_slice").agg(
        F.min("_place").alias("low"), F.count("*").alias("size")
    )
    to_skip_sql = f"{count} - (sum(size) OVER (ORDER BY _slice) - size) AS to_skip"
    start_slice = slice_stats.selectExpr("low", "size", to_skip_sql).where(
        "to_skip >= 0 AND to_skip < size"
    )
    (start_id,) = start_slice.selectExpr("min(low + to_skip)").first()
    return (
        indexed.where(col("_place") >= start_id).orderBy("_place").drop(*index_columns)
    )
