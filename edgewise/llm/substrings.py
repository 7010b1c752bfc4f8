"""Exact substring deduplication across a corpus, using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content:

1. Each window of words has an *anchor* (a minimizer): the minimum hash of its n-grams. Identical
   windows have identical anchors, and consecutive windows that share an anchor form a *passage*.
2. Only passages with a repeated anchor can contain a duplicate. They are partitioned by anchor,
   keeping the earliest of any exact copies. To avoid skew, each window with a hot anchor is
   partitioned by its own hash instead.
3. Each shard indexes its passages and searches for them in that index. Hashes are only used for
   partitioning: words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from edgewise.llm.documents import (
    KeySet,
    left_join_details,
    keyed_texts,
    inner_join_details,
)
from edgewise.llm.kernels.fm_index import FmIndex
from edgewise.llm.tasks import declared, to_list_array, map_shards, map_slices
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import skew_safe_join

# One odd multiplier for each word of an anchor.
_ANCHOR_WEIGHTS = np.array(
    [xxh3_64_intdigest(bytes([i])) | 1 for i in range(8)], np.uint64
)
_HOT_ANCHOR_SHARD_FRACTION = 0.05


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = 20, shard_passages: int = 20_000
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. An occurrence is earlier if it has a smaller document id,
    or starts earlier in the same document, based on the original input. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals (zero-based word offsets, end
    exclusive) and the remaining words joined by spaces as ``text``. ``shard_passages`` limits the
    size of each index and does not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and
    get the same result. Different texts with the same id are separate documents, ordered by hash,
    and null ids sort last.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    texts = keyed_texts(docs, "binary")
    candidates = _find_repeated_anchors(
        texts, window_size, int(shard_passages * _HOT_ANCHOR_SHARD_FRACTION)
    )
    candidate_keys = KeySet(candidates)

    passages = map_slices(
        inner_join_details(texts, candidates, candidate_keys),
        lambda batch: _deduplicate_passages(batch, window_size),
        "route long, passage binary, key long, variant long, start int",
    )
    first_occurrences = passages.groupBy("route", "passage").agg(
        expr("min(struct(key, variant, start)) AS place")
    )
    search_results = map_shards(
        first_occurrences.select("route", "passage", "place.*"),
        lambda shard: _search_shard(shard, window_size),
        "key long, variant long, start int, repeats array<int>",
        shard_passages,
    )
    results_by_key = search_results.groupBy("key").agg(
        expr("collect_list(struct(variant, start, repeats)) AS findings")
    )
    return map_slices(
        left_join_details(
            texts, candidates.join(results_by_key, "key", "left"), candidate_keys
        ),
        lambda batch: _remove_duplicates_in_batch(batch, window_size),
        f"{declared(texts, 'doc_id')}, n_words long, n_removed long, "
        "removed array<struct<start: int, end: int>>, text string",
    )


def _find_repeated_anchors(
    texts: DataFrame, window_size: int, hot_threshold: int
) -> DataFrame:
    """Return the repeated ``anchors`` and their ``hot`` subset for each ``key`` that has any."""

    def extract_anchors(batch: pa.RecordBatch) -> list:
        anchor_arrays = [
            _split_passages(text.split(), window_size)[0]
            for text in batch["text"].to_pylist()
        ]
        return [batch["key"], to_list_array(anchor_arrays)]

    saved_anchors = save(
        map_slices(texts, extract_anchors, "key long, anchors array<long>")
    )
    anchors = saved_anchors.rows.selectExpr("key", "explode(anchors) AS anchor")
    repeated_anchors = anchors.groupBy("anchor").count().where("count > 1")
    candidates = stage(
        skew_safe_join(anchors, repeated_anchors, "anchor")
        .groupBy("key")
        .agg(
            expr("collect_set(anchor) AS anchors"),
            expr(f"collect_set(anchor) FILTER (WHERE count > {hot_threshold}) AS hot"),
        )
    )
    saved_anchors.release()
    return candidates


def _split_passages(
    words: list[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's anchor and the start offset of its first window."""
    if len(words) < window_size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    weights = _ANCHOR_WEIGHTS[: (window_size + 1) // 2]
    ngram_hashes = np.convolve(
        np.fromiter(map(crc32, words), np.uint64, len(words)), weights, "valid"
    )
    anchor_positions = sliding_window_view(
        ngram_hashes, window_size - len(weights) + 1
    ).argmin(axis=1)
    anchor_positions += np.arange(len(anchor_positions))
    starts = np.concatenate(
        [[0], np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1]
    )
    return ngram_hashes[anchor_positions[starts]].view(np.int64), starts


def _iter_candidate_passages(
    row: dict, words: list[bytes], window_size: int
) -> Iterator[tuple[int | None, int, int]]:
    """Yield ``(anchor, start, end)`` for each passage to search.

    A passage with a hot anchor is split into individual windows, each with an anchor of None.
    """
    if not row["anchors"]:
        return
    repeated_anchors = set(row["anchors"])
    hot_anchors = set(row["hot"])
    anchors, starts = (
        values.tolist() for values in _split_passages(words, window_size)
    )
    for anchor, start, stop in zip(
        anchors, starts, [*starts[1:], len(words) - window_size + 1]
    ):
        if anchor in hot_anchors:
            yield from (
                (None, offset, offset + window_size) for offset in range(start, stop)
            )
        elif anchor in repeated_anchors:
            yield anchor, start, stop + window_size - 1


def _hash_text(text: bytes) -> int:
    return xxh3_64_intdigest(text) >> 1


def _deduplicate_passages(batch: pa.RecordBatch, window_size: int) -> list:
    first_occurrences: dict[tuple[int | None, bytes], tuple[int, int, int]] = {}
    for row in batch.to_pylist():
        words = row["text"].split()
        text_hash = _hash_text(row["text"])
        for anchor, start, end in _iter_candidate_passages(row, words, window_size):
            passage = (anchor, b" ".join(words[start:end]))
            location = (row["key"], text_hash, start)
            if location < first_occurrences.setdefault(passage, location):
                first_occurrences[passage] = location
    shard_keys = [
        _hash_text(text) if anchor is None else anchor
        for anchor, text in first_occurrences
    ]
    locations = np.array(list(first_occurrences.values()), np.int64).reshape(-1, 3)
    return [shard_keys, [text for _, text in first_occurrences], *locations.T]


def _search_shard(shard: pa.Table, window_size: int) -> list:
    """For each passage, return the document offsets of the windows that also occur earlier."""
    location_cols = ("key", "variant", "start")
    shard = shard.sort_by([(name, "ascending") for name in location_cols])
    words = pc.split_pattern(shard["passage"].combine_chunks(), b" ")
    passage_bounds = words.offsets.to_numpy()
    word_ids = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        passage_bounds[1:],
        0,
    )

    window_counts = np.diff(passage_bounds) - window_size + 1
    passage_ids = np.repeat(np.arange(len(shard)), window_counts)
    offsets = (
        np.arange(len(passage_ids))
        - (np.cumsum(window_counts) - window_counts)[passage_ids]
    )
    positions = passage_bounds[passage_ids] + passage_ids + offsets

    index = FmIndex(word_ids, window_size)
    # Every window matches itself, so a duplicate requires two occurrences.
    match_lengths, index_rows = index.matching_statistics(
        word_ids, positions + window_size, occurrences=2
    )
    full_matches = np.flatnonzero(match_lengths == window_size)
    duplicates = full_matches[
        index.first_positions(index_rows[full_matches]) < positions[full_matches]
    ]

    starts = shard["start"].to_numpy()[passage_ids[duplicates]] + offsets[duplicates]
    list_offsets = np.searchsorted(passage_ids[duplicates], np.arange(len(shard) + 1))
    duplicate_starts = pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), starts.astype(np.int32)
    )
    return [*(shard[name] for name in location_cols), duplicate_starts]


def _compute_removal_intervals(
    row: dict, words: list[bytes], window_size: int
) -> list[tuple[int, int]]:
    text_hash = _hash_text(row["text"])
    search_results = {
        f["start"]: f["repeats"]
        for f in row["findings"] or ()
        if f["variant"] == text_hash
    }
    merged: list[tuple[int, int]] = []
    for _, start, end in _iter_candidate_passages(row, words, window_size):
        # A passage with no search result is an exact copy of an earlier one, so remove all of it.
        spans = (
            [(s, s + window_size) for s in search_results[start]]
            if start in search_results
            else [(start, end)]
        )
        for span_start, span_end in spans:
            if merged and span_start <= merged[-1][1]:
                span_start = merged.pop()[0]
            merged.append((span_start, span_end))
    return merged


def _remove_duplicates_in_batch(batch: pa.RecordBatch, window_size: int) -> list:
    results = []
    for row in batch.to_pylist():
        words = row["text"].split()
        removed_intervals = _compute_removal_intervals(row, words, window_size)
        retained_words, position = [], 0
        for start, end in [*removed_intervals, (len(words), None)]:
            retained_words += words[position:start]
            position = end
        text = b" ".join(retained_words).decode(errors="replace")
        results.append(
            (len(words), len(words) - len(retained_words), removed_intervals, text)
        )
    return [batch["doc_id"], *zip(*results)]
