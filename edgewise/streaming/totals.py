"""Running totals over a stream of links. Late links are added to the corresponding totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window

from edgewise.sources.store import StoreTransaction, Store
from edgewise.streaming.batches import append_new_rows


def update_degrees(draft: StoreTransaction, links: DataFrame) -> None:
    """Update the ``degrees`` table with new links."""
    valid_links = links.dropna(subset=["src_id", "dst_id"])
    valid_links = valid_links.select("link_id", "src_id", "dst_id", "created_at")
    degree_deltas = append_new_rows(draft, "links", valid_links, "link_id").selectExpr(
        "stack(2, src_id, 1L, 0L, dst_id, 0L, 1L) AS (person_id, out_degree, in_degree)",
        "created_at AS last_active_at",
    )
    draft.merge("degrees", degree_deltas, _sum_degrees)


def read_degrees(store: Store) -> DataFrame:
    """Return each person's ``out_degree``, ``in_degree`` and ``last_active_at``."""
    return store.read("degrees", _sum_degrees)


def _sum_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("person_id").agg(
        expr("sum(out_degree) AS out_degree"),
        expr("sum(in_degree) AS in_degree"),
        expr("max(last_active_at) AS last_active_at"),
    )


def update_city_windows(
    people: DataFrame,
    length: str,
    slide: str,
    draft: StoreTransaction,
    links: DataFrame,
) -> None:
    """Aggregate new links between known people into sliding ``windows`` by the receiver's city.

    ``length`` must be a multiple of ``slide``. Links are pre-aggregated per slide interval, so
    only the partial sums are replicated across overlapping windows.
    """
    valid_links = links.dropna(subset=["src_id", "dst_id", "created_at"])
    valid_links = valid_links.select(
        "link_id", "src_id", "dst_id", "weight", "created_at"
    )
    bucketed_df = (
        append_new_rows(draft, "links", valid_links, "link_id")
        .join(people.selectExpr("person_id AS src_id"), "src_id", "left_semi")
        .join(people.selectExpr("person_id AS dst_id", "city"), "dst_id")
        .select(
            window("created_at", slide)["start"].alias("window_start"),
            "city",
            expr("1L AS link_count"),
            expr("coalesce(weight, 0) AS total_weight"),
        )
    )
    windows = _sum_windows(bucketed_df).withColumn(
        "window", window("window_start", length, slide)
    )
    draft.merge(
        "windows", windows.withColumn("window_start", col("window.start")), _sum_windows
    )


def read_city_windows(store: Store) -> DataFrame:
    """Return the ``link_count`` and ``total_weight`` per ``window_start`` and ``city``."""
    return store.read("windows", _sum_windows)


def _sum_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "city").agg(
        expr("sum(link_count) AS link_count"), expr("sum(total_weight) AS total_weight")
    )
