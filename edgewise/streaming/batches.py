"""Micro-batch processing of a stream into a store with exactly-once semantics.

No watermark is used, because it would drop late rows and miss duplicates that arrive even later.
Instead, all state is held in the store's tables, and each batch's changes are committed atomically
with its row keys. A batch replayed after a restart is deduplicated against those keys, which makes
replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from edgewise.plans.frames import union_all
from edgewise.plans.scratch import scratch_scope
from edgewise.sources.store import StoreTransaction, Store
from edgewise.sources.tables import create_local_df

Update = Callable[[StoreTransaction, DataFrame], None]
KeyRange = tuple[object, object] | None


def start_stream(
    stream: DataFrame, store: Store, update: Update, **trigger: object
) -> StreamingQuery:
    """Start applying ``update`` to each micro-batch, resuming from the store's checkpoint."""

    def commit_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(), store.commit() as draft:
            update(draft, batch)

    writer = stream.writeStream.foreachBatch(commit_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.folder}/_stream").start()


def process_available(stream: DataFrame, store: Store, update: Update) -> Store:
    """Process all available data, then stop. Tables are created even if the stream is empty."""
    start_stream(stream, store, update, availableNow=True).awaitTermination()
    if store.version == 0:
        with store.commit() as draft:
            update(draft, create_local_df(store.spark, [], stream.schema))
    return store


def filter_new_rows(
    store: Store,
    tables: Sequence[str],
    df: DataFrame,
    key: str,
    key_range: KeyRange = None,
) -> DataFrame:
    """Return the distinct rows whose key is not in any of the given tables.

    Only stored keys within the batch's key range are read, so Parquet can skip most of the history
    when keys increase over time. Pass the minimum and maximum key as ``key_range`` to avoid an
    extra scan of the batch.
    """
    key_dfs = [store.read(table).select(key) for table in tables if table in store]
    if not key_dfs:
        return df.distinct()
    min_key, max_key = key_range or df.agg(F.min(key), F.max(key)).first()
    existing_keys = union_all(key_dfs).where(
        col(key).between(lit(min_key), lit(max_key))
    )
    return df.distinct().join(existing_keys, key, "left_anti").select(*df.columns)


def append_new_rows(
    draft: StoreTransaction,
    table: str,
    df: DataFrame,
    key: str,
    key_range: KeyRange = None,
) -> DataFrame:
    """Append and return the distinct rows whose key is not already in the table."""
    return draft.append(table, filter_new_rows(draft, [table], df, key, key_range))
