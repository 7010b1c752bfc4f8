"""Apply a change data capture (CDC) feed of upserts and deletes to a vertex table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, struct

from edgewise.plans.frames import union_all
from edgewise.plans.ordering import (
    NextValue,
    PreviousValue,
    RunningTotal,
    with_ordered_scans,
)
from edgewise.sources.store import Store

_REJECTION_REASON_SQL = """CASE
    WHEN {key} IS NULL THEN 'missing_key'
    WHEN changed_at IS NULL THEN 'missing_time'
    WHEN coalesce(change_type, '') NOT IN ('upsert', 'delete') THEN 'unknown_change_type'
END"""


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed that updates the ``values`` columns of the vertices identified by ``key``.

    Each change also has ``change_id``, ``changed_at`` and a ``change_type`` of 'upsert' or
    'delete'. Changes are applied in order of ``changed_at`` and then ``change_id``, regardless of
    late or duplicate delivery. Rows of the base table precede all changes.
    """

    key: str
    values: Sequence[str]

    def narrowed(self, *values: str) -> ChangeFeed:
        """Return a copy of this feed restricted to the given value columns."""
        return ChangeFeed(self.key, values)

    def with_reason(self, changes: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` column, which is null for valid changes."""
        return changes.withColumn(
            "reason", expr(_REJECTION_REASON_SQL.format(key=self.key))
        )

    def valid(self, changes: DataFrame) -> DataFrame:
        """Return the valid changes as events with key, ordering, ``deleted`` and value columns."""
        valid_df = self.with_reason(changes).where("reason IS NULL")
        deleted_sql = "change_type = 'delete' AS deleted"
        return valid_df.selectExpr(
            self.key, "changed_at", "change_id", deleted_sql, *self.values
        )

    def initial(self, base: DataFrame) -> DataFrame:
        """Convert the base table's rows to events with null timestamps, so that they sort first."""
        ordering = (
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS change_id",
        )
        return base.selectExpr(self.key, *ordering, "false AS deleted", *self.values)

    def merge(self, store: Store, base: DataFrame, changes: DataFrame) -> None:
        """Merge changes into the ``vertices`` table, loading it from ``base`` on the first call.

        The table keeps the latest event per key, including deletes as tombstones, so that a
        late-arriving upsert cannot restore a deleted vertex. Invalid changes go to ``quarantine``.
        """
        with store.commit() as txn:
            if "vertices" not in txn:
                txn.append(
                    "vertices", self.initial(base).selectExpr("*", "true AS in_base")
                )
            events = self.valid(changes).selectExpr("*", "false AS in_base")
            txn.merge("vertices", events, self._last_events)
            invalid_df = (
                self.with_reason(changes).where("reason IS NOT NULL").distinct()
            )
            if "quarantine" in txn:
                invalid_df = invalid_df.join(
                    txn.read("quarantine"), "change_id", "left_anti"
                )
            txn.append("quarantine", invalid_df)

    def current(self, store: Store) -> DataFrame:
        """Return the non-deleted vertices, with an ``outcome`` of 'kept', 'updated' or 'created'."""
        outcome_sql = (
            "if(changed_at IS NULL, 'kept', if(in_base, 'updated', 'created'))"
        )
        active_df = store.read("vertices", self._last_events).where("NOT deleted")
        return active_df.selectExpr(self.key, *self.values, f"{outcome_sql} AS outcome")

    def versions(self, events: DataFrame) -> DataFrame:
        """Number distinct events as SCD type 2 versions, valid until their vertex's next event."""
        timelines = with_ordered_scans(
            events,
            [self.key],
            ["changed_at", "change_id"],
            version_no=RunningTotal("int(NOT deleted)"),
            valid_to=NextValue("changed_at"),
        )
        return timelines.where("NOT deleted").selectExpr(
            self.key,
            "int(version_no)",
            "changed_at AS valid_from",
            "valid_to",
            *self.values,
        )

    def as_of(
        self, base: DataFrame, changes: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Return each distinct probe with its vertex's values as of ``at``, if it existed then.

        Probes have the key, ``at`` and a numeric ``probe_id``. They are unioned with the events and
        sorted instead of joined, so the cost per vertex is probes + events, not probes * events.
        """
        events = self.initial(base).unionByName(self.valid(changes).distinct())
        events = events.selectExpr(
            self.key,
            "changed_at AS at",
            "false AS is_probe",
            "change_id AS probe_id",
            f"struct(deleted, {', '.join(self.values)}) AS event",
        )
        timelines = with_ordered_scans(
            union_all([probes.distinct().selectExpr("*", "true AS is_probe"), events]),
            [self.key],
            ["at", "is_probe", "probe_id"],
            sized_like=probes.select(self.key).union(changes.select(self.key)),
            state=PreviousValue("event"),
        )
        matched_probes = timelines.where("is_probe AND NOT state.deleted")
        return matched_probes.select(
            *probes.columns, *(f"state.{name}" for name in self.values)
        )

    def _last_events(self, events: DataFrame) -> DataFrame:
        latest = F.max(
            struct("changed_at", "change_id", "deleted", *self.values)
        ).alias("last")
        grouped = events.groupBy(self.key).agg(
            latest, bool_or("in_base").alias("in_base")
        )
        return grouped.select(self.key, "last.*", "in_base")
