"""Byte-pair encoding (BPE) and decoding. Text shared across documents is encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from edgewise.llm.documents import (
    KeySet,
    left_join_details,
    keyed_texts,
    inner_join_details,
)
from edgewise.llm.kernels.byte_codec import ByteCodec, read_vocabulary
from edgewise.llm.tasks import declared, to_list_array, map_slices, broadcast_per_worker
from edgewise.plans.scratch import save
from edgewise.plans.skew import skew_safe_join

# Gear rolling hash: each byte maps to a random word that is shifted out over the next 32 bytes.
_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and count of ``reused_bytes`` from shared chunks.

    Content-defined chunking splits texts into chunks of about ``chunk_bytes``, so a passage gets
    the same boundaries at any offset. Chunks that occur in multiple documents are encoded once per
    corpus and joined back. Each document then encodes only its unique text and re-encodes around
    the chunk boundaries. For any chunk size, the ids match those of the tokenizers library without
    added special tokens. ``round_trip`` adds the ``decoded`` text in the same pass.

    Null and empty texts produce no tokens. Every row is encoded from its own text, so duplicate
    rows, duplicate ids and null ids each get their own result.
    """
    get_codec = broadcast_per_worker(
        docs.sparkSession, ByteCodec, *read_vocabulary(tokenizer_path)
    )
    texts = keyed_texts(docs, "binary")
    chunk_refs = _find_shared_chunks(texts, chunk_bytes)
    encoded_chunks = _encode_shared_chunks(
        texts, chunk_refs.where("key = owner"), get_codec, chunk_bytes
    )
    chunks_by_doc = (
        skew_safe_join(chunk_refs, encoded_chunks, "chunk")
        .groupBy("key")
        .agg(expr("collect_list(struct(chunk, ids)) AS known"))
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        results = [
            _encode_with_cache(get_codec(), text, _index_by_chunk(chunks), chunk_bytes)
            for text, chunks in zip(batch["text"].to_pylist(), batch["known"])
        ]
        ids, reused_bytes = zip(*results)
        columns = [batch["doc_id"], to_list_array(ids), reused_bytes]
        return (
            columns + [[_decode_text(get_codec(), row) for row in ids]]
            if round_trip
            else columns
        )

    schema = f"{declared(texts, 'doc_id')}, ids array<int>, reused_bytes long"
    schema += ", decoded string" if round_trip else ""
    return map_slices(
        left_join_details(texts, chunks_by_doc, KeySet(chunk_refs)),
        encode_batch,
        schema,
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes
    become the replacement character.
    """
    get_codec = broadcast_per_worker(
        encoded_docs.sparkSession, ByteCodec, *read_vocabulary(tokenizer_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [_decode_text(get_codec(), ids.values.to_numpy()) for ids in batch["ids"]],
        ]

    ids_expr = "array_compact(coalesce(CAST(ids AS array<int>), array())) AS ids"
    schema = f"{declared(encoded_docs, 'doc_id')}, text string"
    return map_slices(
        encoded_docs.selectExpr("doc_id", ids_expr), decode_batch, schema, heavy="ids"
    )


def iter_chunks(text: bytes, chunk_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Yield (digest, start, end) per content-defined chunk, never splitting a UTF-8 character."""
    data = np.frombuffer(text, np.uint8)
    rolling_hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8, 16):
        rolling_hashes[span:] += rolling_hashes[:-span] << span
    boundaries = [0]
    for offset in np.flatnonzero(rolling_hashes < (1 << 32) // chunk_bytes).tolist():
        if offset - boundaries[-1] > chunk_bytes // 8 and text[offset] & 0xC0 != 0x80:
            boundaries.append(offset)
    for start, end in pairwise([*boundaries, len(text)]) if text else ():
        yield xxh3_64_intdigest(text[start:end]) >> 1, start, end


def _find_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per ``key`` and shared ``chunk``, with the chunk's lowest key as ``owner``."""

    def list_chunks(batch: pa.RecordBatch) -> list:
        digest_sets = [
            {c[0] for c in iter_chunks(text, chunk_bytes)}
            for text in batch["text"].to_pylist()
        ]
        return [batch["key"], list(map(list, digest_sets))]

    doc_chunks = save(map_slices(texts, list_chunks, "key long, chunks array<long>"))
    chunk_refs = doc_chunks.rows.selectExpr("key", "explode(chunks) AS chunk")
    chunk_stats = chunk_refs.groupBy("chunk").agg(
        F.min("key").alias("owner"), count("*").alias("holders")
    )
    shared_chunks = chunk_stats.where("holders > 1").drop("holders")
    return doc_chunks.succeeded_by(
        skew_safe_join(chunk_refs, shared_chunks, "chunk")
    ).rows


def _encode_shared_chunks(
    texts: DataFrame,
    owned_chunks: DataFrame,
    get_codec: Callable[[], ByteCodec],
    chunk_bytes: int,
) -> DataFrame:
    """Encode each shared ``chunk`` into token ``ids``, reading it from its owner's text."""

    def encode_owned_chunks(batch: pa.RecordBatch) -> list:
        ids_by_digest = {}
        for text, digests in zip(
            batch["text"].to_pylist(), map(set, batch["owned"].to_pylist())
        ):
            for digest, start, end in iter_chunks(text, chunk_bytes):
                if digest in digests and digest not in ids_by_digest:
                    ids_by_digest[digest] = get_codec().encode(text[start:end])
        # Skip chunks inside a single long word: fixing their boundaries would fully re-encode them.
        ids_by_digest = {
            digest: ids
            for digest, ids in ids_by_digest.items()
            if get_codec().has_word_opening(ids)
        }
        return [list(ids_by_digest), list(ids_by_digest.values())]

    chunks_by_owner = owned_chunks.groupBy("key").agg(
        collect_set("chunk").alias("owned")
    )
    owner_texts = inner_join_details(texts, chunks_by_owner, KeySet(owned_chunks))
    return map_slices(owner_texts, encode_owned_chunks, "chunk long, ids array<int>")


def _index_by_chunk(encoded_chunks: pa.ListScalar) -> dict[int, np.ndarray]:
    if not encoded_chunks.is_valid:
        return {}
    digests, ids = encoded_chunks.values.flatten()
    return dict(zip(digests.to_pylist(), ids.to_numpy(zero_copy_only=False)))


def _encode_with_cache(
    codec: ByteCodec, text: bytes, cache: dict[int, np.ndarray], chunk_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the text's token ids and the number of bytes covered by cached encodings."""
    segments, offset, reused_bytes = [], 0, 0
    for digest, start, end in iter_chunks(text, chunk_bytes) if cache else ():
        # Compare the bytes to guard against hash collisions.
        if digest in cache and codec.decode(cache[digest]) == text[start:end]:
            if offset < start:
                segments.append(codec.encode(text[offset:start]))
            segments.append(cache[digest])
            offset = end
            reused_bytes = reused_bytes + end - start
    if offset < len(text):
        segments.append(codec.encode(text[offset:]))
    return codec.splice(segments), reused_bytes


def _decode_text(codec: ByteCodec, ids: np.ndarray) -> str:
    return codec.decode(ids).decode(errors="replace")
