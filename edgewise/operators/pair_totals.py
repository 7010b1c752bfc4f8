"""Aggregate links into one stored relationship per ordered pair of people, with running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgewise.plans.scratch import save_partitions, scratch_scope
from edgewise.sources.store import StoreTransaction, Store
from edgewise.streaming.batches import KeyRange, append_new_rows

_LINK_COLUMNS = ["link_id", "src_id", "dst_id", "weight", "channel", "created_at"]
_MONTH_SQL = "trunc(date(received_at), 'month')"


def merge_by_month(store: Store, links: DataFrame) -> None:
    """Merge links into the ``pairs`` table, with one commit per month of ``received_at``.

    A month is skipped if the fingerprint of its link ids is unchanged since the last merge. The
    input is scanned at most twice, regardless of how many months it spans.
    """
    links = links.dropna(subset=["src_id", "dst_id"])
    fingerprints = store.notes.get("months", {})
    months = sorted(_describe_months(links).collect())
    pending = {
        month.name: month
        for month in months
        if fingerprints.get(month.name) != month.fingerprint
    }
    with scratch_scope():
        for name, batch in _iter_monthly_batches(links, list(pending)):
            with store.commit() as txn:
                merge_batch(
                    txn, batch, (pending[name].least_id, pending[name].greatest_id)
                )
                txn.notes.setdefault("months", {})[name] = pending[name].fingerprint
    if "pairs" not in store:
        with store.commit() as txn:
            merge_batch(txn, links)


def merge_batch(
    txn: StoreTransaction, links: DataFrame, id_range: KeyRange = None
) -> None:
    """Add links to the per-pair totals idempotently, ignoring links that were already merged."""
    new_links = append_new_rows(
        txn, "merged_links", links.select(*_LINK_COLUMNS), "link_id", id_range
    )
    totals = new_links.selectExpr(
        "src_id",
        "dst_id",
        "1L AS link_count",
        "bigint(coalesce(weight, 0)) AS total_weight",
        "created_at AS first_at",
        "created_at AS last_at",
        "link_id AS last_link_id",
        "channel AS last_channel",
    )
    txn.merge("pairs", totals, _merge_totals)


def read_pairs(store: Store) -> DataFrame:
    """Return each pair with its totals across all merged batches."""
    return store.read("pairs", _merge_totals).drop("last_link_id")


def _describe_months(links: DataFrame) -> DataFrame:
    """Return each month's ``name`` (its first day) and the fingerprint and range of its ids."""
    month_stats = links.groupBy(expr(f"{_MONTH_SQL} AS month")).agg(
        expr(
            "concat(count(1), ':', sum(CAST(xxhash64(link_id) AS decimal(28)))) AS fingerprint"
        ),
        expr("min(link_id) AS least_id"),
        expr("max(link_id) AS greatest_id"),
    )
    return month_stats.selectExpr("string(month) AS name", "* EXCEPT (month)")


def _iter_monthly_batches(
    links: DataFrame, months: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each month with its links. A batch is only valid until the next one is requested.

    Spark doesn't push TIMESTAMP_NTZ predicates down to Parquet, so filtering by month would cost
    a full scan each time. Multiple months are partitioned in a single pass instead.
    """
    if len(months) == 1:
        start = f"TIMESTAMP_NTZ '{months[0]}'"
        month_filter = (
            f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
        )
        yield months[0], links.where(month_filter)
    elif months:
        links_with_month = links.selectExpr(*_LINK_COLUMNS, f"{_MONTH_SQL} AS month")
        for name, partition in save_partitions(
            links_with_month, "month", months
        ).items():
            yield name, partition.rows
            partition.release()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy("src_id", "dst_id")
        .agg(
            expr("sum(link_count) AS link_count"),
            expr("sum(total_weight) AS total_weight"),
            expr("min(first_at) AS first_at"),
            expr("max(struct(last_at, last_link_id, last_channel)) AS last"),
        )
        .selectExpr("* EXCEPT (last)", "last.*")
    )
