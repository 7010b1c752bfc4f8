"""A compressed full-text index (FM-index) over integer symbols, with batched search."""

from __future__ import annotations

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_bits = self._words[word_index] & _LOW_BIT_MASKS[positions & 63]
        return self._before[word_index] + np.bitwise_count(low_bits)


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, storing each level's nodes contiguously."""

    def __init__(self, symbols: np.ndarray, num_symbols: int) -> None:
        self._levels = []
        for shift in reversed(range((num_symbols - 1).bit_length())):
            bits = (symbols >> shift) & 1 == 1
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._leaf_starts = self._descend(
            np.arange(num_symbols), np.zeros(num_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            ones = level.rank(positions)
            positions = np.where(
                (symbols >> shift) & 1 == 1, level.zeros + ones, positions - ones
            )
        return positions


class FmIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, for patterns up to length ``depth``.

    Symbol 0 is the passage separator and text terminator. The index stores neither the text nor its
    suffix array, only the first position of each repeated substring of length ``depth``.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._size, self._depth = len(text), depth
        suffix_array, is_group_start = _sort_suffixes(text, depth)
        counts = np.bincount(text)
        self._smaller = np.cumsum(counts) - counts
        self._preceding = WaveletTree(text[suffix_array - 1], len(counts))
        is_repeat_start = is_group_start & ~np.append(is_group_start[1:], True)
        first_positions = np.minimum.reduceat(
            suffix_array, np.flatnonzero(is_group_start)
        )
        self._repeats = BitVector(is_repeat_start)
        self._first_positions = first_positions[is_repeat_start[is_group_start]].astype(
            np.int32
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match before each end offset that occurs at least ``occurrences`` times.

        Backward search runs on all offsets together, stopping at ``depth`` symbols or a separator.
        Returns the match lengths and each match's first suffix array row.
        """
        lengths, rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, self._depth + 1):
            positions = ends[active] - length
            symbols = np.where(positions >= 0, query[positions], 0)
            bounds = self._smaller[symbols] + self._preceding.rank(symbols, bounds)
            found = (bounds[1] - bounds[0] >= occurrences) & (symbols != 0)
            active, bounds = active[found], bounds[:, found]
            lengths[active], rows[active] = length, bounds[0]
            if not len(active):
                break
        return lengths, rows

    def first_positions(self, rows: np.ndarray) -> np.ndarray:
        """Map each repeated full-depth match's first suffix array row to its first occurrence."""
        return self._first_positions[self._repeats.rank(rows)]


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols and flag where that prefix changes."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        keys = (ranks << 32) | np.concatenate([ranks, np.zeros(step, np.int64)])[step:]
        suffix_array = np.argsort(keys)
        is_group_start = np.diff(keys[suffix_array], prepend=-1) != 0
        prefix_len += step
        if prefix_len == depth:
            return suffix_array, is_group_start
        ranks[suffix_array] = np.cumsum(is_group_start)
