"""Incremental matching of links with replies in the opposite direction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from edgewise.functions.times import bucket, duration_to_micros
from edgewise.plans.frames import union_all
from edgewise.sources.store import StoreTransaction
from edgewise.streaming.timed_links import append_new_links, get_time_range


def update_replies(
    within: timedelta, draft: StoreTransaction, links: DataFrame
) -> None:
    """Append to ``replies`` each link paired with a later reverse link within the given duration.

    Each match is emitted exactly once, in the batch where the second of its two links arrives.
    """
    max_delay = duration_to_micros(within)
    stored_links = draft.read("links") if "links" in draft else None
    new_links = append_new_links(draft, links.where("src_id != dst_id"))
    join_inputs = [(new_links, new_links)]
    if stored_links is not None:
        min_time, max_time = get_time_range(new_links)
        candidates = stored_links.where(
            col("at").between(min_time - max_delay, max_time + max_delay)
        )
        join_inputs = [
            (new_links, new_links.union(candidates)),
            (candidates, new_links),
        ]
    draft.append(
        "replies", union_all(_matches(*pair, max_delay) for pair in join_inputs)
    )


def _matches(left_df: DataFrame, right_df: DataFrame, max_delay: int) -> DataFrame:
    """Match ``left_df`` links to a higher ID with reverse links in ``right_df``, in either order.

    The join key includes a time bucket, so a high-volume pair's links only join those close in
    time. ``max_delay`` is in microseconds.
    """
    link_sql = "struct(at, link_id, src_id, dst_id)"
    time_buckets = sequence(
        bucket(f"at - {max_delay}", 2 * max_delay),
        bucket(f"at + {max_delay}", 2 * max_delay),
    )
    forward_df = left_df.where("src_id < dst_id").withColumn(
        "period", explode(time_buckets)
    )
    reverse_df = right_df.where("src_id > dst_id").withColumn(
        "period", bucket("at", 2 * max_delay)
    )
    forward_df = forward_df.selectExpr(
        "src_id AS low", "dst_id AS high", "period", f"{link_sql} AS up"
    )
    reverse_df = reverse_df.selectExpr(
        "dst_id AS low", "src_id AS high", "period", f"{link_sql} AS down"
    )
    return (
        forward_df.join(reverse_df, ["low", "high", "period"])
        .where(f"abs(up.at - down.at) BETWEEN 1 AND {max_delay}")
        .selectExpr("least(up, down) AS link", "greatest(up, down) AS reply")
        .selectExpr(
            "link.link_id",
            "reply.link_id AS reply_id",
            "link.src_id",
            "link.dst_id",
            "reply.at - link.at AS delay_micros",
        )
    )
