"""Join results back to documents while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    shiftright,
)

from edgewise.plans.broadcast import get_broadcast_threshold, broadcast_if_small
from edgewise.plans.scratch import save

# The document id or, if it is null, a surrogate key above 2^62 derived from a hash of the text.
KEY_SQL = f"coalesce(bigint(doc_id), shiftrightunsigned(xxhash64(coalesce(text, '')), 2) + {1 << 62})"

# Sets of keys are stored as bitmaps, one 64-bit word per block of consecutive keys.
BITMAP_BLOCK_SQL = "shiftright(key, 6)"
BIT_MASK_SQL = "shiftleft(1L, int(key & 63))"

# Above this fill ratio, a filter prunes too few documents to justify a second scan.
_MAX_FILTER_FILL_RATIO = 0.5


def keyed_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select ``doc_id``, a non-null ``key`` and a non-null ``text``."""
    text_sql = f"CAST(coalesce(text, '') AS {text_type}) AS text"
    return docs.selectExpr("doc_id", f"{KEY_SQL} AS key", text_sql)


class BitmapFilter:
    """An approximate membership filter over key bitmaps, broadcastable at any input size.

    Every column except ``block`` is a bitmap. Blocks share a fixed number of slots, so false
    positives are possible but false negatives are not. ``fill`` is the fraction of bits set.
    """

    def __init__(self, bitmaps: DataFrame) -> None:
        bitmap_columns = [name for name in bitmaps.columns if name != "block"]
        self._slots = self.capacity(bitmaps.sparkSession, len(bitmap_columns)) // 64
        # Rotate each word so that ids with a stride of 64 don't all collide on one bit.
        rotation_sql = "(hash(block) & 63)"
        word_aggs = (
            expr(
                f"bit_or(shiftleft({n}, {rotation_sql}) | shiftrightunsigned({n}, 64 - {rotation_sql})) AS {n}"
            )
            for n in bitmap_columns
        )
        slot_bitmaps = bitmaps.groupBy(
            pmod("block", lit(self._slots)).alias("slot")
        ).agg(*word_aggs)
        bit_count_sql = " + ".join(f"bit_count({name})" for name in bitmap_columns)
        saved = save(slot_bitmaps, ones=f"coalesce(sum({bit_count_sql}), 0)")
        self.rows = broadcast(saved.rows)
        self.fill = saved.metrics["ones"] / (64 * self._slots * len(bitmap_columns))

    @staticmethod
    def capacity(spark: SparkSession, num_bitmaps: int) -> int:
        """Return how many consecutive keys fit without collisions, given the number of bitmaps."""
        return 64 * max(get_broadcast_threshold(spark) // (8 * (num_bitmaps + 2)), 1)

    def serves(self, key: Column) -> Column:
        """Return the join condition that matches a key to its slot in ``rows``."""
        return pmod(shiftright(key, 6), lit(self._slots)) == self.rows["slot"]

    def passes(self, key: Column, bitmap_column: str) -> Column:
        """Test whether a key may be in the named bitmap, once it is joined to its slot."""
        bit_position = key.bitwiseAND(63) + F.hash(shiftright(key, 6))
        return (
            bit_get(self.rows[bitmap_column], bit_position.bitwiseAND(63).cast("int"))
            == 1
        )


class KeySet:
    """The values of a ``key`` column, stored as a bitmap that is broadcast if small.

    A larger set uses a shuffle join, limited to the documents that pass its ``BitmapFilter``.
    """

    def __init__(self, keys: DataFrame) -> None:
        blocks = keys.groupBy(expr(f"{BITMAP_BLOCK_SQL} AS block")).agg(
            expr(f"bit_or({BIT_MASK_SQL}) AS bits")
        )
        self._blocks, self._small = broadcast_if_small(blocks)
        prefilter = None if self._small else BitmapFilter(self._blocks)
        self._screen = (
            prefilter
            if prefilter and prefilter.fill <= _MAX_FILTER_FILL_RATIO
            else None
        )

    def only(self, docs: DataFrame, key: str = KEY_SQL) -> DataFrame:
        """Return the documents whose key is in the set."""
        candidates, _ = self.split(docs, key)
        return (
            candidates if self._small else self._exactly(candidates, key, "left_semi")
        )

    def without(self, docs: DataFrame, key: str = KEY_SQL) -> DataFrame:
        """Return the documents whose key is not in the set."""
        candidates, unmatched = self.split(docs, key)
        return (
            unmatched
            if self._small
            else self._exactly(candidates, key, "left_anti").union(unmatched)
        )

    def split(self, docs: DataFrame, key: str = KEY_SQL) -> tuple[DataFrame, DataFrame]:
        """Split documents into candidate matches and definite non-matches, without a shuffle."""
        if self._small:
            return self._exactly(docs, key, "left_semi"), self._exactly(
                docs, key, "left_anti"
            )
        if self._screen is None:
            return docs, docs.where("false")
        slots = self._screen.rows
        might_contain = self._screen.serves(expr(key)) & self._screen.passes(
            expr(key), "bits"
        )
        return docs.join(slots, might_contain, "left_semi"), docs.join(
            slots, might_contain, "left_anti"
        )

    def _exactly(self, docs: DataFrame, key: str, how: str) -> DataFrame:
        bit = bit_get(self._blocks["bits"], expr(key).bitwiseAND(63).cast("int"))
        is_member = (shiftright(expr(key), 6) == self._blocks["block"]) & (bit == 1)
        return docs.join(self._blocks, is_member, how)


def left_join_details(
    texts: DataFrame, details: DataFrame, detail_keys: KeySet
) -> DataFrame:
    """Left-join ``details`` on ``key``. ``detail_keys`` must cover every text that has details.

    Texts that the key set rules out bypass the shuffle.
    """
    candidates, unmatched = detail_keys.split(texts, "key")
    return candidates.join(details, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def inner_join_details(
    texts: DataFrame, details: DataFrame, detail_keys: KeySet
) -> DataFrame:
    """Like ``left_join_details``, but drop the texts that have no details."""
    candidates, _ = detail_keys.split(texts, "key")
    return candidates.join(details, "key")


def pack_source_rows(docs: DataFrame) -> DataFrame:
    """Like ``keyed_texts``, but pack each row into a ``source`` struct to avoid name collisions."""
    return docs.selectExpr(
        "struct(*) AS source", f"{KEY_SQL} AS key", "coalesce(text, '') AS text"
    )


def unpack_source_rows(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``source``, updating ``text`` and ``n_chars`` where ``new_text`` is not null."""
    df = df.select("source", new_text.alias("new_text"))
    updates = {"text": col("new_text"), "n_chars": length("new_text")}
    columns = []
    for field in df.schema["source"].dataType:
        value = col("source").getField(field.name)
        if field.name in updates:
            value = coalesce(updates[field.name], value)
        columns.append(value.alias(field.name))
    return df.select(columns)
