"""Helpers for the ``links`` table, which stores link history for temporal pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.functions.times import to_micros
from edgewise.sources.store import StoreTransaction
from edgewise.streaming.batches import append_new_rows


def append_new_links(draft: StoreTransaction, links: DataFrame) -> DataFrame:
    """Append and return new links with non-null ID, endpoints and time (``at``, microseconds)."""
    timed_links = links.select(
        "link_id", "src_id", "dst_id", to_micros("created_at").alias("at")
    )
    return append_new_rows(draft, "links", timed_links.dropna(), "link_id")


def get_time_range(
    df: DataFrame, start_col: str = "at", end_col: str = "at"
) -> tuple[int, int]:
    """Return the earliest and latest time, for pushdown filters that skip older history."""
    min_time, max_time = df.selectExpr(f"min({start_col})", f"max({end_col})").first()
    return min_time or 0, max_time or 0
