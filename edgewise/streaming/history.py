"""A versioned (SCD Type 2) vertex table maintained from a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from edgewise.operators.changes import ChangeFeed
from edgewise.plans.skew import skew_safe_join
from edgewise.sources.store import Combine, StoreTransaction, Store
from edgewise.streaming.batches import append_new_rows


def update_history(
    feed: ChangeFeed, base: DataFrame, draft: StoreTransaction, changes: DataFrame
) -> None:
    """Apply valid changes to the ``history`` table and write invalid ones to ``quarantine``.

    A late change can fall anywhere in a vertex's history, so the full history is recomputed for
    each vertex in the batch. Its version count never decreases, so the upsert replaces all of its
    old rows.
    """
    invalid_changes = feed.with_reason(changes).where("reason IS NOT NULL")
    append_new_rows(draft, "quarantine", invalid_changes, "change_id")
    new_changes = append_new_rows(draft, "changes", feed.valid(changes), "change_id")
    events = feed.initial(base).unionByName(draft.read("changes"))
    if "history" in draft:
        events = skew_safe_join(
            events, new_changes.select(feed.key).distinct(), feed.key, "left_semi"
        )
    versions = feed.versions(events).withColumn("written_in", lit(draft.version))
    draft.merge("history", versions, _make_latest_combiner(feed))


def read_history(feed: ChangeFeed, store: Store) -> DataFrame:
    """Return all vertex versions with their ``version_no``, ``valid_from`` and ``valid_to``."""
    return store.read("history", _make_latest_combiner(feed)).drop("written_in")


def _make_latest_combiner(feed: ChangeFeed) -> Combine:
    def combine(versions: DataFrame) -> DataFrame:
        row = struct("valid_from", "valid_to", *feed.values, "written_in")
        latest_row = max_by(row, "written_in").alias("row")
        latest_df = versions.groupBy(feed.key, "version_no").agg(latest_row)
        return latest_df.select(feed.key, "version_no", "row.*")

    return combine
