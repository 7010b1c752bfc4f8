"""Exact percentiles for groups of any size.

Small groups are collected into sorted arrays. Large groups are never sorted or collected: a
histogram locates the bucket containing each target rank, and the next histogram covers only that
bucket. Map-side aggregation means that only counts are shuffled for large groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from edgewise.plans.broadcast import get_broadcast_threshold, estimate_row_bytes
from edgewise.plans.frames import quoted, union_all
from edgewise.plans.scratch import SavedFrame, save, stage
from edgewise.plans.skew import hot_rows

# A histogram has about 2**_BUCKET_BITS buckets, so 64-bit values need at most seven passes.
_BUCKET_BITS = 10
# Maximum size of a group collected into an array, as a fraction of the hot-key threshold.
_LISTED_SHARE = 0.1

_FEW_LEFT = f"inside <= {2**_BUCKET_BITS}"
_SPAN_BITS = "int(ceil(log2(double(CAST(high AS decimal(20)) - low + 1))))"
_SHIFT = f"if({_FEW_LEFT}, 0, greatest({_SPAN_BITS} - {_BUCKET_BITS}, 0))"
# Bucket floating-point values by sign and exponent first, then use equal-width buckets.
_FLOAT_BUCKET = f"""CASE
    WHEN {_FEW_LEFT} THEN value
    WHEN try_divide(high, low) BETWEEN 0.25 AND 4
        THEN rint((value - low) / (high - low) * {2**_BUCKET_BITS})
    ELSE signum(value) * coalesce(rint(log2(abs(value))) + 2000, 0)
END"""


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[int | float]
) -> DataFrame:
    """Return one row per ``keys`` group and ``per_cent``, with the group's value ``count``.

    ``discrete`` is the smallest value whose cumulative distribution reaches the percentile.
    ``continuous`` is a double, linearly interpolated between the two nearest ranks. Values must
    be integers or floating-point numbers. Null and NaN values are ignored, and groups with no
    other values produce no rows. Null keys are grouped like any other key.
    """
    if not percentiles or not all(0 <= percentile <= 100 for percentile in percentiles):
        raise ValueError("give one or more percentages from 0 to 100")
    is_integral = isinstance(rows.schema[value].dataType, IntegralType)
    if not is_integral and not isinstance(
        rows.schema[value].dataType, DoubleType | FloatType
    ):
        raise TypeError(f"{value} is no integer or floating-point number")
    literals = ", ".join(
        f"{Decimal(str(percentile)):f}" for percentile in dict.fromkeys(percentiles)
    )
    percentiles_sql = f"array({literals})"

    # Wrap the keys in a struct to make joins null-safe.
    group_col = struct(lit(0).alias("_all"), *map(quoted, keys)).alias("group")
    value_col = (
        col(quoted(value)).cast("bigint" if is_integral else "double").alias("value")
    )
    values = stage(
        rows.select(group_col, value_col).where(
            "value IS NOT NULL AND NOT isnan(value)"
        )
    )
    group_stats = values.groupBy("group").agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    large_groups = group_stats.where(
        col("count") > _LISTED_SHARE * hot_rows(rows.sparkSession)
    )
    ranges = save(
        large_groups.selectExpr("*", "0L AS skipped", "count AS inside"),
        **_build_range_metrics(large_groups),
    )

    small_group_values = values.join(
        _broadcast_ranges_if_small(ranges), "group", "left_anti"
    )
    small_groups = small_group_values.groupBy("group").agg(
        expr("sort_array(collect_list(value)) AS sorted")
    )
    small_groups = small_groups.withColumn("count", expr("bigint(size(sorted))"))
    bounds_dfs = [
        _find_bracketing_values(
            small_groups, percentiles_sql, "sorted[int({rank}) - 1]"
        )
    ]
    if ranges.metrics["bytes"]:
        large_group_values = stage(
            values.join(_broadcast_ranges_if_small(ranges), "group", "left_semi")
        )
        while ranges.metrics["open"]:
            refined_ranges = _narrowed(
                large_group_values, ranges, percentiles_sql, is_integral
            )
            ranges = save(refined_ranges, **_build_range_metrics(refined_ranges))
        runs = ranges.rows.groupBy("group", "count").agg(
            expr("collect_list(struct(skipped, low)) AS runs")
        )
        bounds_dfs.append(
            _find_bracketing_values(
                runs,
                percentiles_sql,
                "array_max(filter(runs, r -> r.skipped < {rank})).low",
            )
        )

    lower_sql = "CAST(below AS decimal(20))" if is_integral else "below"
    interpolated = f"{lower_sql} + (above - {lower_sql}) * (position % 1)"
    if not is_integral:
        # A weighted mean avoids overflow and handles infinity, but may not be monotonic.
        weighted_mean = "below * (1 - position % 1) + above * (position % 1)"
        interpolated = (
            f"if(above - below < double('inf'), {interpolated}, {weighted_mean})"
        )
    return union_all(bounds_dfs).selectExpr(
        *(f"group.{quoted(key)}" for key in keys),
        "per_cent",
        "count",
        "if(count * 0.01BD * per_cent <= floor(position), below, above) AS discrete",
        f"if(below = above, double(below), double({interpolated})) AS continuous",
    )


def _percentile_position_sql(percentile: str) -> str:
    """Return SQL for the exact 1-based fractional rank of a percentile among ``count`` values."""
    return f"(1 + (count - 1) * 0.01BD * {percentile})"


def _find_bracketing_values(
    groups: DataFrame, wanted: str, lookup_template: str
) -> DataFrame:
    """Return each percentile's ``position`` and the values ``below`` and ``above``, per group."""
    exploded_df = groups.selectExpr("*", f"explode({wanted}) AS per_cent")
    return exploded_df.withColumn(
        "position", expr(_percentile_position_sql("per_cent"))
    ).selectExpr(
        "group",
        "per_cent",
        "count",
        "position",
        f"{lookup_template.format(rank='floor(position)')} AS below",
        f"{lookup_template.format(rank='ceil(position)')} AS above",
    )


def _build_range_metrics(ranges: DataFrame) -> dict[str, str]:
    row_bytes_sql = f"{2 * estimate_row_bytes(ranges)}L + octet_length(string(group))"
    return {
        "open": "count_if(low < high)",
        "bytes": f"coalesce(sum({row_bytes_sql}), 0)",
    }


def _broadcast_ranges_if_small(ranges: SavedFrame) -> DataFrame:
    can_broadcast = ranges.metrics["bytes"] <= get_broadcast_threshold(
        ranges.rows.sparkSession
    )
    return broadcast(ranges.rows) if can_broadcast else ranges.rows


def _narrowed(
    values: DataFrame, ranges: SavedFrame, wanted: str, whole: bool
) -> DataFrame:
    """Replace each unresolved range with its histogram buckets that contain a target rank.

    ``inside`` counts the values from ``low`` to ``high``; ``skipped`` counts those below ``low``.
    """
    unresolved = _broadcast_ranges_if_small(ranges).where("low < high")
    if whole:
        unresolved = unresolved.withColumn("shift", expr(_SHIFT))
    bucket = expr("shiftright(value, shift)" if whole else _FLOAT_BUCKET)
    histogram = (
        values.join(unresolved, "group")
        .where("value BETWEEN low AND high")
        .groupBy("group", "count", "skipped", bucket.alias("bucket"))
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("count(1) inside"),
        )
    )
    running_count = "sum(inside) OVER (PARTITION BY group, skipped ORDER BY bucket)"
    buckets = histogram.withColumn(
        "skipped", expr(f"skipped + {running_count} - inside")
    )
    rank_in_bucket = f"{_percentile_position_sql('per_cent')} - skipped"
    contains_rank = f"exists({wanted}, per_cent -> {rank_in_bucket} > 0 AND {rank_in_bucket} < inside + 1)"
    return ranges.rows.where("low = high").unionByName(
        buckets.where(contains_rank).drop("bucket")
    )
