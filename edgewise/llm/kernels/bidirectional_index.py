"""Find words at edit distance 1 with bidirectional FM-index search schemes (Kucherov et al., 2016).

A match is a pair of equally sized suffix array intervals, one for the text and one for the reversed
text. Matches are extended in batches, stored as the columns of an array with three rows: forward
interval start, reverse interval start and interval size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from edgewise.llm.kernels.fm_index import BitVector

LEFT, RIGHT = -1, 1

_DELIMITER = 0
_SIZE_ROW = 2


class _DirectionalIndex:
    """The Burrows-Wheeler transform for one search direction, stored as a wavelet matrix.

    Row ``own`` of a match holds this direction's interval start. Descending the levels also counts
    the smaller symbols in that interval, which gives the offset of the other direction's interval.
    """

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray, own: int) -> None:
        self._own, self._levels = own, []
        counts = np.bincount(text)
        symbols = text[suffix_array - 1]
        for shift in reversed(range((len(counts) - 1).bit_length())):
            bits = (symbols >> shift) & 1 == 1
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._offsets = np.cumsum(counts) - counts
        self._offsets[symbols[leaf_starts]] -= leaf_starts

    def extend(self, matches: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Extend each match by its corresponding symbol."""
        for shift, level in self._levels:
            zero_child, one_child = self._halves(matches, level)
            matches = np.where((symbols >> shift) & 1 == 1, one_child, zero_child)
        matches[self._own] += self._offsets[symbols]
        return matches

    def branch(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all single-symbol extensions as (source columns, symbols, extended matches)."""
        columns = np.arange(matches.shape[1])
        symbols = np.zeros(matches.shape[1], np.int64)
        for shift, level in self._levels:
            matches = np.hstack(self._halves(matches, level))
            found = matches[_SIZE_ROW] > 0
            matches = matches[:, found]
            columns = np.tile(columns, 2)[found]
            symbols = np.concatenate([symbols, symbols | (1 << shift)])[found]
        matches[self._own] += self._offsets[symbols]
        return columns, symbols, matches

    def _halves(
        self, matches: np.ndarray, level: BitVector
    ) -> tuple[np.ndarray, np.ndarray]:
        start = matches[self._own]
        size = matches[_SIZE_ROW]
        ones_before = level.rank(start)
        ones = level.rank(start + size) - ones_before
        zero_child = matches.copy()
        one_child = np.empty_like(matches)
        zero_child[self._own] -= ones_before
        zero_child[_SIZE_ROW] -= ones
        one_child[self._own] = level.zeros + ones_before
        one_child[1 - self._own] = matches[1 - self._own] + zero_child[_SIZE_ROW]
        one_child[_SIZE_ROW] = ones
        return zero_child, one_child


class WordIndex:
    """An index of distinct, non-empty words, stored delimiter-prefixed in a circular text."""

    def __init__(self, words: Sequence[str]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = np.cumsum(self._lengths + 1) - self._lengths
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        text = np.insert(
            symbols, self._starts - np.arange(1, len(words) + 1), _DELIMITER
        )
        self._patterns = np.append(text, _DELIMITER)

        depth = self._lengths.max() + 2
        suffix_array = _sort_rotations(text, depth)
        self._word_at_rank = np.searchsorted(self._starts, suffix_array[: len(words)])
        self._sides = {
            LEFT: _DirectionalIndex(text, suffix_array, own=0),
            RIGHT: _DirectionalIndex(
                text[::-1], _sort_rotations(text[::-1], depth), own=1
            ),
        }

    def variants(
        self, word_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (word ids, variant ids) for variants one edit from the given words.

        The edit substitutes or deletes a character in ``[low, high)``, a range that must lie in
        one half of the word. The other half is matched exactly, from the middle outwards, before
        the search reverses direction. Substitutions only use a greater character, and deletions
        only remove the last of a run of equal characters, so ranges that cover all words find each
        pair exactly once.
        """
        mids = self._lengths[word_ids] // 2
        for step, mask in ((RIGHT, lows >= mids), (LEFT, lows < mids)):
            offsets = (
                (mids, lows, highs - 1)
                if step == RIGHT
                else (mids - 1, highs - 1, lows)
            )
            pivots, first, last = (
                self._starts[word_ids[mask]] + np.stack(offsets)[:, mask]
            )
            root_matches = np.zeros((3, len(pivots)), np.int64)
            root_matches[_SIZE_ROW] = len(self._patterns) - 1
            active, half_matches = self._to_delimiter(
                root_matches, pivots - step, -step
            )
            search_bounds = pivots[active], first[active], last[active]
            for columns, matches in self._with_one_error(
                half_matches, *search_bounds, step
            ):
                yield word_ids[mask][active[columns]], self._word_at_rank[matches[0]]

    def _with_one_error(
        self,
        matches: np.ndarray,
        pos: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        step: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend matches from ``pos``, trying an edit at each position in ``[first, last]``."""
        index = self._sides[step]
        active = np.arange(len(pos))
        while True:
            # An interval of size one contains only the query word itself.
            viable = (matches[_SIZE_ROW] > 1) & (step * pos <= step * last[active])
            active = active[viable]
            matches = matches[:, viable]
            pos = pos[viable]
            if not len(active):
                return
            expected = self._patterns[pos]
            editable = np.flatnonzero(step * pos >= step * first[active])
            columns, symbols, substitutions = index.branch(matches[:, editable])
            is_greater = symbols > expected[editable[columns]]
            deletions = editable[
                expected[editable] != self._patterns[pos[editable] + 1]
            ]
            edited = np.concatenate([editable[columns[is_greater]], deletions])
            candidates = np.hstack(
                [substitutions[:, is_greater], matches[:, deletions]]
            )
            found, full_matches = self._to_delimiter(
                candidates, pos[edited] + step, step
            )
            yield active[edited[found]], full_matches
            matches = index.extend(matches, expected)
            pos = pos + step

    def _to_delimiter(
        self, matches: np.ndarray, pos: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match exactly through the next delimiter; return the matching columns and intervals."""
        active = np.arange(len(pos))
        columns, results = [active[:0]], [matches[:, :0]]
        while len(active):
            symbols = self._patterns[pos]
            matches = self._sides[step].extend(matches, symbols)
            found = matches[_SIZE_ROW] > 0
            done = found & (symbols == _DELIMITER)
            pending = found & (symbols != _DELIMITER)
            columns.append(active[done])
            results.append(matches[:, done])
            active = active[pending]
            matches = matches[:, pending]
            pos = pos[pending] + step
        return np.concatenate(columns), np.hstack(results)


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all cyclic rotations, sorted by at least ``depth`` leading symbols."""
    keys, prefix_len = text.astype(np.int64), 1
    while True:
        while prefix_len < depth and (bits := int(keys.max()).bit_length()) < 32:
            keys = (keys << bits) | np.roll(keys, -prefix_len)
            prefix_len = 2 * prefix_len
        order = np.argsort(keys)
        ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if prefix_len >= depth or ranks[-1] == len(text):
            return order
        keys[order] = ranks
