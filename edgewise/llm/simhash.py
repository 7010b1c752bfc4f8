"""Near-duplicate document detection using SimHash and indexes sorted in Gray code order."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by
from xxhash import xxh64_intdigest

from edgewise.algorithms.components import connected_components
from edgewise.llm.documents import KeySet, keyed_texts, pack_source_rows
from edgewise.llm.kernels.forest import UnionFind
from edgewise.llm.kernels.gray_index import GrayIndex
from edgewise.llm.tasks import declared, map_shards, map_slices
from edgewise.plans.frames import union_all
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import skew_safe_join

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``distance``,
    and each connected component is labelled with its smallest id. All links are found; ``shard_size``
    only limits the size of each index. Null and empty texts have fingerprint zero and are linked as
    usual. Rows with the same id are treated as one document and share a component. Rows with a null
    id use their surrogate key.
    """
    return _assign_components(docs, shingle_words, distance, shard_size).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id per ``find_near_duplicates`` component.

    If several rows have that id, keep one whose text sorts first.
    """
    components = _assign_components(docs, shingle_words, distance, shard_size)
    representatives = components.where("key = component_id").groupBy("key").count()
    saved = save(representatives, repeated="count_if(count > 1)")
    unique_id_docs = KeySet(saved.rows.where("count = 1")).only(docs)
    if not saved.metrics["repeated"]:
        return unique_id_docs
    duplicate_id_docs = pack_source_rows(
        KeySet(saved.rows.where("count > 1")).only(docs)
    )
    deduplicated = duplicate_id_docs.groupBy("key").agg(
        min_by("source", "text").alias("source")
    )
    return unique_id_docs.union(deduplicated.select("source.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash by bitwise majority vote over shingle hashes. Ties give 0.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, shard_size: int
) -> DataFrame:
    """Return edges between ``id``s that connect all distinct ``fingerprint``s within ``distance``."""

    def find_shard_edges(shard: pa.Table) -> list:
        ids, id_indices = np.unique(shard["id"].to_numpy(), return_inverse=True)
        values, masks = (
            shard[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        union_find = UnionFind(len(ids))
        for mask in np.unique(masks):
            group_indices = id_indices[masks == mask]
            for left, right in GrayIndex(values[masks == mask], mask).close_pairs(
                distance
            ):
                union_find.link(group_indices[left], group_indices[right])
        parents = ids[union_find.parents()]
        return [ids[parents != ids], parents[parents != ids]]

    buckets = _assign_buckets(fingerprints, distance, shard_size)
    return map_shards(
        buckets, find_shard_edges, "src long, dst long", shard_size
    ).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, distance: int, shard_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= distance < 64:
        raise ValueError(
            "shingles need a word, and the distance must lie between 0 and 63"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        values = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return [batch["doc_id"], batch["key"], values]

    texts = keyed_texts(docs, "binary")
    hashed_docs = stage(
        map_slices(
            texts,
            fingerprint_batch,
            f"{declared(texts, 'doc_id', 'key')}, fingerprint long",
        )
    )
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("id"))
    )
    members = stage(hashed_docs.join(fingerprints, "fingerprint"))
    edges = find_spanning_edges(fingerprints, distance, shard_size).union(
        _links_by_shared_id(members)
    )
    return skew_safe_join(
        members, connected_components(edges), "id", "left"
    ).selectExpr(
        "doc_id", "key", "fingerprint", "coalesce(component, id) AS component_id"
    )


def _links_by_shared_id(members: DataFrame) -> DataFrame:
    id_ranges = members.groupBy("key").agg(
        F.min("id").alias("dst"), F.max("id").alias("last")
    )
    return skew_safe_join(members, id_ranges.where("dst < last"), "key").selectExpr(
        "id AS src", "dst"
    )


def _assign_buckets(
    fingerprints: DataFrame, distance: int, shard_size: int
) -> DataFrame:
    """Replicate fingerprints into buckets so that any two within ``distance`` share a ``route``.

    When the bits are split into ``distance + 1`` bands, such a pair matches exactly on at least one
    band, identified by its ``mask``. Buckets larger than a shard are split again on their unused bits.
    """
    pending, masks, finalized = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        refinements = {mask: _refine_mask(mask, distance) for mask in masks}
        cases = (
            f"WHEN {mask}L THEN array({'L, '.join(map(str, refinements[mask]))}L)"
            for mask in refinements
        )
        routed = pending.selectExpr(
            "*", f"explode(CASE mask {' '.join(cases)} END) AS finer"
        )
        routed = routed.selectExpr(
            "id",
            "fingerprint",
            "finer AS mask",
            "xxhash64(finer, fingerprint & finer) AS route",
        )
        bucket_sizes = (
            routed.where(f"bit_count(~mask) > {distance}").groupBy("route").count()
        )
        oversized = save(
            bucket_sizes.where(f"count > {shard_size}").select("route"),
            buckets="count(1)",
        )
        if not oversized.metrics["buckets"]:
            return union_all([*finalized, routed])
        finalized.append(routed.join(oversized.rows, "route", "left_anti"))
        pending = stage(routed.join(oversized.rows, "route", "left_semi").distinct())
        masks = set().union(*refinements.values())


def _refine_mask(mask: int, distance: int) -> list[int]:
    unused_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return [
        mask | sum(unused_bits[band :: distance + 1]) for band in range(distance + 1)
    ]
