"""Iterative Pregel-style message passing over arcs that are shuffled only once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, pmod

from edgewise.plans.frames import union_all
from edgewise.plans.scratch import SavedFrame, checkpoint, save
from edgewise.plans.skew import find_hot_keys, hot_rows, skew_safe_join
from edgewise.session import bind_to_session, clone_session

# Rows per partition: enough to justify a task, but few enough to fit in its hash table.
_FEWEST_ROWS = 40_000
_MOST_ROWS = 2_000_000
_HUB_PARTS_PER_PARTITION = 4

# Merge the delta into the full state once it exceeds this fraction of it, or after this many steps.
_AMENDED_SHARE = 0.25
_MOST_AMENDMENTS = 12

# Compact a visited set's parts into one when this many are at the same compaction level.
_FOLD_AT = 6


class SuperstepRunner:
    """Runs supersteps over approximately ``rows`` rows, checkpointing the state after each one.

    Supersteps run in a separate session with adaptive query execution (AQE) disabled, since it
    would hide the state's partitioning from the next step. ``partitions`` is therefore set here.
    """

    def __init__(self, spark: SparkSession, rows: int) -> None:
        parallel_tasks = min(
            spark.sparkContext.defaultParallelism, ceil(rows / _FEWEST_ROWS)
        )
        self.partitions = max(2, parallel_tasks, ceil(rows / _MOST_ROWS))
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": self.partitions,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            # Every step is replanned, and needs neither inferred filters nor a verbose plan string.
            "spark.sql.constraintPropagation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
        self._spark = spark
        self.session = clone_session(spark, settings)
        self._task_rows = hot_rows(spark)
        self._state: SavedFrame | None = None
        self._amended: SavedFrame | None = None
        self._inbox: SavedFrame | None = None
        self._amendments = 0

    def keep(self, rows: DataFrame, **metrics: str) -> SavedFrame:
        """Run a superstep and checkpoint its rows, computing the metrics in the same pass."""
        saved = checkpoint(bind_to_session(rows, self.session), **metrics)
        return replace(saved, rows=bind_to_session(saved.rows, self._spark))

    def advance(self, state: DataFrame, **metrics: str) -> SavedFrame:
        """Checkpoint the next state and release the previous one."""
        saved = self.keep(state, **metrics)
        for stale in filter(None, (self._state, self._amended)):
            stale.release()
        self._state, self._amended, self._amendments = saved, None, 0
        return saved

    def amend(self, state: DataFrame, **metrics: str) -> SavedFrame:
        """Like ``advance``, but write only a delta when few rows are flagged as ``changed``.

        For a delta, the metrics cover only the rows changed since the last full checkpoint.
        The additional metric ``whole`` indicates whether the full state was written.
        """
        if not self._amending:
            count_metrics = {"_size": "count(1)", "_changed": "count_if(changed)"}
            saved = self.advance(state, **metrics, **count_metrics)
            return replace(saved, metrics={**saved.metrics, "whole": True})

        delta = state.where("changed")
        if self._amended:
            combined = delta.selectExpr("*", "1 AS _age").union(
                self._amended.rows.selectExpr("*", "2")
            )
            delta = gather(
                combined,
                **{c: f"min_by({c}, _age)" for c in delta.columns if c != "id"},
            )
        saved = self.keep(delta, **metrics, _changed="count(1)")
        for stale in filter(None, (self._amended, self._inbox)):
            stale.release()
        self._amended, self._inbox, self._amendments = saved, None, self._amendments + 1
        unchanged = self._state.rows.join(
            saved.rows.hint("shuffle_hash"), "id", "left_anti"
        )
        current_state = unchanged.unionByName(saved.rows)
        return replace(
            saved, rows=current_state, metrics={**saved.metrics, "whole": False}
        )

    def addressed(
        self, state: DataFrame, senders: DataFrame, inbox: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the state rows required by the next ``amend`` call, and their messages.

        When few rows of a large state change, only rows that send or receive a message are needed.
        """
        if not self._amending or self._state.metrics["_size"] <= self._task_rows:
            return state, inbox
        self._inbox = self.keep(inbox)
        active_ids = senders.select("id").union(self._inbox.rows.select("id"))
        return (
            state.join(active_ids.hint("shuffle_hash"), "id", "left_semi"),
            self._inbox.rows,
        )

    @property
    def _amending(self) -> bool:
        latest = self._amended or self._state
        state_size = self._state.metrics.get("_size")
        is_small_delta = (
            state_size is not None
            and latest.metrics["_changed"] <= _AMENDED_SHARE * state_size
        )
        return is_small_delta and self._amendments < _MOST_AMENDMENTS

    @property
    def last_written(self) -> DataFrame:
        """A subset of the state that includes every row changed by the last superstep."""
        return (self._amended or self._state).rows


class PregelGraph(SuperstepRunner):
    """Cached arcs partitioned by sender, plus the vertex state of the running algorithm.

    State is a DataFrame with one row per ``id``. It is co-partitioned with the arcs, so a superstep
    shuffles only its messages, after map-side aggregation. A hub's arcs are salted across several
    partitions, and the hub's state is replicated to each of them.

    ``by_sender`` sorts the arcs so that copies of a large message are adjacent and compress well.
    """

    def __init__(
        self,
        arcs: DataFrame,
        arc_count: int,
        vertex_count: int = 0,
        by_sender: bool = False,
    ) -> None:
        super().__init__(arcs.sparkSession, arc_count + vertex_count)
        self._hubs = (
            find_hot_keys(arcs, ["src"])
            if arc_count > hot_rows(arcs.sparkSession)
            else None
        )
        if self._hubs is None:
            self._keys = ["src"]
        else:
            self._keys = ["src", "_part"]
            rows_per_salt = ceil(
                arc_count / (self.partitions * _HUB_PARTS_PER_PARTITION)
            )
            self._hubs = self._hubs.selectExpr(
                "src", f"int(ceil(_rows / {rows_per_salt})) AS _parts"
            )
            salt = pmod(F.hash(*arcs.columns), expr("coalesce(_parts, 1)"))
            arcs = self._with_parts(arcs).select(*arcs.columns, salt.alias("_part"))
        partitioned = bind_to_session(arcs, self.session).repartition(
            self.partitions, *self._keys
        )
        if by_sender:
            partitioned = partitioned.sortWithinPartitions("src")
        self._cached = bind_to_session(partitioned.persist(), self._spark)

    @property
    def has_hubs(self) -> bool:
        return self._hubs is not None

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._hubs), "src", "left")

    def send(self, senders: DataFrame) -> DataFrame:
        """Join senders to their outgoing arcs, keeping all columns, with the receiver as ``id``."""
        senders = senders.withColumnRenamed("id", "src")
        if self._hubs is not None:
            senders = self._with_parts(senders).selectExpr(
                *senders.columns,
                "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _part",
            )
        messages = self._cached.join(senders.hint("shuffle_hash"), self._keys)
        return messages.withColumnRenamed("dst", "id")

    def out_totals(self, **aggregates: str) -> DataFrame:
        """Compute the named SQL aggregates over the outgoing arcs of each ``id``."""
        return gather(self._cached.withColumnRenamed("src", "id"), **aggregates)

    def close(self) -> None:
        self._cached.unpersist()


@contextmanager
def network_of(arcs: DataFrame, vertex_count: int = 0) -> Iterator[PregelGraph]:
    """Yield a ``PregelGraph`` over the arcs. Only the final state remains readable after exit.

    Pass ``vertex_count`` if the state also includes isolated vertices.
    """
    saved = save(arcs, arcs="count(1)")
    graph = PregelGraph(saved.rows, saved.metrics["arcs"], vertex_count)
    try:
        yield graph
    finally:
        graph.close()
        saved.release()


class VisitedSet:
    """The rows visited by a search, one per key. Each step writes only its new rows.

    Pass ``steps=None`` if the search size is unknown. Rows are then saved as tables, which Spark
    scans without a shuffle whenever it can determine that few rows are being added.
    """

    def __init__(self, steps: SuperstepRunner | None, keys: list[str]) -> None:
        self._steps, self._keys = steps, keys
        self._keep = steps.keep if steps else save
        self._parts: list[SavedFrame] = []
        self._folds: list[int] = []

    @property
    def rows(self) -> DataFrame:
        return union_all(part.rows for part in self._parts)

    def add(self, rows: DataFrame) -> DataFrame | None:
        """Insert and return the rows with unvisited keys, or return None if there are none.

        The result is only guaranteed to be readable until more rows have been added.
        """
        if self._parts:
            rows = rows.join(self._to_check(rows), self._keys, "left_anti")
        added = self._keep(rows, added="count(1)")
        while (
            len(self._folds) >= _FOLD_AT and self._folds[-_FOLD_AT] == self._folds[-1]
        ):
            old_parts = self._parts[-_FOLD_AT:]
            compacted = self._keep(
                union_all(p.rows for p in old_parts).repartition(*self._keys)
            )
            self._parts[-_FOLD_AT:], self._folds[-_FOLD_AT:] = [compacted], [
                self._folds[-1] + 1
            ]
            for part in old_parts:
                part.release()
        self._parts.append(added)
        self._folds.append(0)
        return added.rows if added.metrics["added"] else None

    def _to_check(self, candidates: DataFrame) -> DataFrame:
        if self._steps:
            return self.rows.hint("shuffle_hash")
        return self.rows.join(candidates, self._keys, "left_semi")


def gather(messages: DataFrame, **aggregates: str) -> DataFrame:
    """Group messages by ``id`` and compute the named SQL aggregates."""
    agg_columns = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return messages.groupBy("id").agg(*agg_columns)


def outer_join_by_id(state: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return the full outer join of two DataFrames that each have one row per ``id``.

    Implemented as a union because a checkpoint inherits its plan's size estimate. A join would
    square that estimate in every superstep, until computing the estimate alone stalls the job.
    """
    combined = state.unionByName(inbox, allowMissingColumns=True)
    return gather(
        combined,
        **{name: f"first({name}, true)" for name in combined.columns if name != "id"},
    )


def non_inlined_literal(value: float) -> str:
    """Return a SQL expression for a number that changes with every superstep.

    A plain literal would be inlined into the generated code, forcing recompilation and JIT warm-up
    each time. An array is passed by reference instead, and the index prevents constant folding.
    """
    return f"array({value!r}D)[pmod(hash(id), 1)]"


def filter_arcs_by_vertices(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the arcs whose endpoints both appear in the ``id`` column of ``vertices``."""
    filtered = arcs
    for endpoint in ("src", "dst"):
        filtered = skew_safe_join(
            filtered, vertices.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
        )
    return filtered.select(*arcs.columns)


def relabel_arcs(arcs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace arc endpoints using the (old, new) pairs in ``id_mapping``, keeping unmapped ones."""
    relabeled = arcs
    for endpoint in ("src", "dst"):
        relabeled = skew_safe_join(
            relabeled, id_mapping.toDF(endpoint, "_name"), endpoint, "left"
        )
        relabeled = relabeled.withColumn(endpoint, coalesce("_name", endpoint)).drop(
            "_name"
        )
    return relabeled.select(*arcs.columns)


def to_bidirectional_arcs(pairs: DataFrame) -> DataFrame:
    """Expand each undirected pair into one arc per direction, copying any other columns."""
    other_columns = [name for name in pairs.columns if name not in ("src", "dst")]
    return pairs.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )
