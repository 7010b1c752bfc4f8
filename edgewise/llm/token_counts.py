"""Count byte-pair encoding (BPE) tokens without materialising them."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from edgewise.llm.documents import keyed_texts
from edgewise.llm.tasks import declared, map_slices, broadcast_per_worker

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 32


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens`` for a SentencePiece BPE model.

    The count is the number of initial symbols minus the number of merges; no token ids are
    generated. BOS and EOS tokens are not added, and strings such as ``<s>`` are ordinary text. Rows
    are processed independently without a shuffle, so duplicate rows and null ids are preserved. A
    null or empty text has no tokens. When pairs have the same rank, the leftmost merges first.
    """
    get_counter = broadcast_per_worker(
        docs.sparkSession, TokenCounter, read_merge_ranks(model_path)
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        count_text = get_counter().count
        token_counts = [count_text(text.decode(errors="replace")) for text in texts]
        return [batch["doc_id"], list(map(len, texts)), token_counts]

    texts = keyed_texts(docs, "binary").drop("key")
    return map_slices(
        texts, count_batch, f"{declared(texts, 'doc_id')}, n_bytes long, n_tokens long"
    )


def read_merge_ranks(model_path: str) -> dict[str, int]:
    """Return the one-based merge rank of each piece in a BPE model.

    The model must use byte fallback and no normalisation.
    """
    model = SentencePieceProcessor(model_file=model_path)
    piece_ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    probe = " A\t\N{LATIN SMALL LIGATURE FI}  "
    if model.normalize(probe) != _add_space_markers(probe) or not any(
        map(model.is_byte, piece_ids)
    ):
        raise ValueError(f"{model_path} must keep text as it is and fall back to bytes")
    if any(
        re.search(f"[^{_SPACE}]{_SPACE}|.\n|\n.", piece, re.DOTALL) for piece in scores
    ):
        raise ValueError(f"{model_path} has pieces that span words or lines")
    sorted_scores = sorted(set(scores.values()), reverse=True)
    ranks = {score: rank for rank, score in enumerate(sorted_scores, 1)}
    return {piece: ranks[score] for piece, score in scores.items()}


def _add_space_markers(text: str) -> str:
    return _SPACE + text.replace(" ", _SPACE)


class TokenCounter(dict):
    """Lazy cache of token counts per word. No piece spans words, so the counts can be summed."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self._ranks = ranks
        self._characters = frozenset(piece for piece in ranks if len(piece) == 1)
        self._words = re.compile(f"{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+|\n").findall

    def count(self, text: str) -> int:
        return (
            sum(map(self.__getitem__, self._words(_add_space_markers(text))))
            if text
            else 0
        )

    def __missing__(self, word: str) -> int:
        symbol_count = len(word)
        if not self._characters.issuperset(word):
            symbol_count = sum(
                1 if c in self._characters else len(c.encode()) for c in word
            )
        token_count = symbol_count - count_merges(word, self._ranks)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = token_count
        return token_count


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in a word, always merging the lowest-ranked adjacent pair first.

    Symbols form a doubly linked list indexed by start offset. The heap uses lazy deletion: when
    one of a pair's symbols is merged elsewhere, the stale entry remains and is skipped when popped.
    """
    length, get_rank = len(word), ranks.get
    next_start = list(range(1, length + 2))
    prev_start = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(word[i : i + 2]))
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        merge_count += 1
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        left_start = prev_start[start]
        right_end = next_start[end]
        if start and (rank := get_rank(word[left_start:end])):
            heappush(heap, (rank, left_start, end))
        if end < length and (rank := get_rank(word[start:right_end])):
            heappush(heap, (rank, start, right_end))
    return merge_count
