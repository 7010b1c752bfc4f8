"""A byte-level BPE codec that encodes text chunks and splices their token sequences."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

# The byte-level BPE pre-tokenization regex, written to minimize backtracking.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from 256 up.
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_LONG_WHITESPACE_LENGTH = 1000
_LONG_WHITESPACE_PATTERN = re.compile(rf"[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_LENGTH},}}")


def read_vocabulary(path: str) -> tuple[list[bytes], dict[str, int]]:
    """Read each token id's bytes and the added tokens from a ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            f"{path} doesn't number its tokens in the order of their merges"
        )
    if any(
        " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
        for t in added
    ):
        raise ValueError(f"{path} has added tokens that depend on white space")

    non_printable = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 256)}
    special_tokens = {token["content"]: token["id"] for token in added}
    regular_tokens = (
        (text, i) for text, i in model["vocab"].items() if text not in special_tokens
    )
    pieces = {
        i: bytes(map(char_to_byte.__getitem__, text)) for text, i in regular_tokens
    }
    pieces |= {i: text.encode() for text, i in special_tokens.items()}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)], special_tokens


class ByteCodec:
    """Encodes, splices and decodes arrays of token ids.

    A *word-start token* is a space followed by non-whitespace. The pre-tokenizer always splits
    before it, regardless of context, so the text between two such tokens can be re-encoded alone.
    """

    def __init__(self, pieces: list[bytes], special_tokens: dict[str, int]) -> None:
        special_ids = set(special_tokens.values())
        ranks = {
            piece: i for i, piece in enumerate(pieces) if piece and i not in special_ids
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = pa.array([*pieces, b""], pa.large_binary())
        self._opens_word = [
            piece[:1] == b" " and bool(piece[1:].decode(errors="ignore")[:1].strip())
            for piece in pieces
        ]

    def encode(self, data: bytes) -> np.ndarray:
        parts = [
            (
                np.array([self._specials[part]], np.uint32)
                if part in self._specials
                else self._merger.encode_to_numpy(part)
            )
            for part in self._parts(data.decode(errors="replace"))
        ]
        return (parts[0] if len(parts) == 1 else np.concatenate(parts)).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        oov_id = len(self._pieces) - 1
        pieces = self._pieces.take(np.where((ids >= 0) & (ids < oov_id), ids, oov_id))
        return pieces.buffers()[2][: pieces.total_values_length].to_pybytes()

    def has_word_opening(self, ids: np.ndarray) -> bool:
        return self._word_opening(ids, range(1, len(ids)), 1) is not None

    def splice(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        finalized, tail = [], np.empty(0, np.int32)
        for chunk in chunks:
            if len(tail):
                prefix, chunk = self._repair(tail, chunk)
                finalized.append(prefix)
            tail = chunk
        return np.concatenate([*finalized, tail])

    def _repair(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode a chunk boundary; return the unchanged left prefix and all tokens after it.

        The window of words around the boundary doubles until the re-encoded tokens match the
        original ones at both ends.
        """
        num_words = 2
        while True:
            start = (
                self._word_opening(left, range(len(left) - 1, 0, -1), num_words) or 0
            )
            end = self._word_opening(right, range(1, len(right)), num_words) or len(
                right
            )
            reencoded = self.encode(
                self.decode(np.concatenate([left[start:], right[:end]]))
            )
            if (not start or reencoded[0] == left[start]) and (
                end == len(right) or reencoded[-1] == right[end - 1]
            ):
                return left[:start], np.concatenate([reencoded, right[end:]])
            num_words *= 2

    def _word_opening(self, ids: np.ndarray, positions: range, nth: int) -> int | None:
        for position in positions:
            nth -= self._opens_word[ids[position]]
            if not nth:
                return position
        return None

    def _parts(self, text: str) -> Iterator[str]:
        """Yield special tokens and the text between them, split only at pre-tokenizer boundaries.

        The regex engine overflows its stack on a very long whitespace run unless it ends the input.
        """
        for part in self._around_specials.split(text):
            start = 0
            for match in (
                _LONG_WHITESPACE_PATTERN.finditer(part)
                if len(part) > 100 * _LONG_WHITESPACE_LENGTH
                else ()
            ):
                if match.end() < len(part):
                    yield part[start : match.end() - 1]
                    start = match.end() - 1
            yield part[start:]
