"""Sessionization of each sender's links into bursts, which late links can extend or merge."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from edgewise.functions.times import bucket, from_micros, duration_to_micros
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join, with_sized_shuffles
from edgewise.sources.store import StoreTransaction, Store
from edgewise.streaming.timed_links import append_new_links, get_time_range

_BURST_COLUMNS = ["src_id", "first", "last", "link_count", "receivers"]


def update_bursts(
    gap: timedelta, fewest_receivers: int, draft: StoreTransaction, links: DataFrame
) -> None:
    """Update ``bursts``, recording those with at least ``fewest_receivers`` in ``alerts``.

    A burst ends when its sender is inactive for longer than ``gap``. Stored bursts that new links
    may extend or merge are retracted by appending them with the opposite sign, then recomputed.
    """
    gap_micros = duration_to_micros(gap)
    new_links = append_new_links(draft, links)
    changes = (
        _recompute_bursts(draft, new_links, gap_micros)
        if "bursts" in draft
        else _compute_bursts(new_links, gap_micros)
    )
    changes = draft.merge(
        "bursts", with_sized_shuffles(changes, new_links.count()), _net_burst_changes
    )
    draft.merge(
        "alerts", changes.where(f"receivers >= {fewest_receivers}"), _net_burst_changes
    )


def read_alerts(store: Store) -> DataFrame:
    """Return each alert's sender, first and last timestamps, and link and receiver counts."""
    time_cols = (from_micros(name).alias(f"{name}_at") for name in ("first", "last"))
    return store.read("alerts", _net_burst_changes).select(
        "src_id", *time_cols, "link_count", "receivers"
    )


def _recompute_bursts(
    draft: StoreTransaction, new_links: DataFrame, gap_micros: int
) -> DataFrame:
    link_intervals = new_links.selectExpr("src_id", "at AS first", "at AS last")
    min_time, max_time = get_time_range(new_links)
    stored_bursts = draft.read("bursts", _net_burst_changes)
    stored_bursts = stored_bursts.where(
        f"last >= {min_time - gap_micros} AND first <= {max_time + gap_micros}"
    )
    within_gap = f"last >= since - {gap_micros} AND first <= until + {gap_micros}"
    affected_bursts = stage(
        skew_safe_join(stored_bursts, _time_range_per_sender(link_intervals), "src_id")
        .where(within_gap)
        .select(*_BURST_COLUMNS)
    )

    time_ranges = stage(
        _time_range_per_sender(
            link_intervals.union(affected_bursts.select(*link_intervals.columns))
        )
    )
    stored_links = draft.read("links").where(
        col("at").between(*get_time_range(time_ranges, "since", "until"))
    )
    affected_links = stored_links.join(time_ranges, "src_id").where(
        "at BETWEEN since AND until"
    )
    return _compute_bursts(affected_links, gap_micros).unionByName(
        affected_bursts.selectExpr("*", "-1L AS sign")
    )


def _time_range_per_sender(intervals: DataFrame) -> DataFrame:
    since = F.min("first").alias("since")
    until = F.max("last").alias("until")
    return intervals.groupBy("src_id").agg(since, until)


def _compute_bursts(links: DataFrame, gap_micros: int) -> DataFrame:
    """Sessionize each sender's links into bursts using time buckets of length ``gap_micros``.

    A sender's links in one bucket always belong to the same burst, so the window runs over buckets
    rather than links. This bounds its rows per day, even for the most active sender.
    """
    links = links.withColumn("period", bucket("at", gap_micros))
    window_sql = "OVER (PARTITION BY src_id ORDER BY period)"
    burst_starts = (
        links.groupBy("src_id", "period")
        .agg(F.min("at").alias("opens"), F.max("at").alias("closes"))
        .selectExpr(
            "*",
            f"if(opens - lag(closes) {window_sql} <= {gap_micros}, NULL, opens) AS begins",
        )
        .selectExpr("src_id", "period", f"max(begins) {window_sql} AS first")
    )
    return (
        links.join(burst_starts, ["src_id", "period"])
        .groupBy("src_id", "first")
        .agg(
            F.max("at").alias("last"),
            count("*").alias("link_count"),
            count_distinct("dst_id").alias("receivers"),
        )
        .selectExpr("*", "1L AS sign")
    )


def _net_burst_changes(bursts: DataFrame) -> DataFrame:
    return (
        bursts.groupBy(*_BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
