"""A hierarchical index for Hamming search over 64-bit codes in Gray order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_MAX_FRONTIER_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in reflected Gray order, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over Gray-ordered codes that stores each shared bit at the highest possible node.

    A node holds the bits common to its subtree, excluding those already held by an ancestor. Codes
    can match only if they agree on the ``fixed`` bitmask, so those bits are the primary sort key.
    """

    def __init__(self, codes: np.ndarray, fixed: int = 0) -> None:
        self._fixed = np.uint64(fixed)
        self._order = np.lexsort([gray_rank(codes), gray_rank(codes & self._fixed)])
        self._codes = codes[self._order]
        self._levels = []
        and_bits = or_bits = self._codes
        while len(and_bits) > _FANOUT:
            starts = np.arange(0, len(and_bits), _FANOUT)
            pattern = and_bits
            shared_mask = ~(and_bits ^ or_bits)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, _FANOUT)[: len(pattern)]
            self._levels.append((pattern, shared_mask & parent_diff_mask))
        self._levels.append((and_bits, ~(and_bits ^ or_bits)))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of codes within ``max_distance`` once, as batches of input indices.

        All codes traverse the tree together. A subtree is pruned for a code as soon as the
        accumulated Hamming distance exceeds ``max_distance``.
        """
        num_codes = len(self._codes)
        zeros = np.zeros(num_codes, np.int64)
        stack = [(len(self._levels), np.stack([np.arange(num_codes), zeros, zeros]))]
        while stack:
            height, frontier = stack.pop()
            if frontier.shape[1] > _MAX_FRONTIER_SIZE:
                stack += [
                    (height, half) for half in np.array_split(frontier, 2, axis=1)
                ]
            elif height:
                stack.append(
                    (height - 1, self._step_down(frontier, height - 1, max_distance))
                )
            else:
                yield self._order[frontier[0]], self._order[frontier[1]]

    def _step_down(
        self, frontier: np.ndarray, height: int, max_distance: int
    ) -> np.ndarray:
        pattern, mask = self._levels[height]
        children = np.repeat(frontier, _FANOUT, axis=1)
        children[1] = (frontier[1][:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        query, node, _ = children
        ends_after_query = (node + 1) * _FANOUT**height > query + 1
        children = children[:, (node < len(pattern)) & ends_after_query]
        query, node, distances = children
        diff_bits = (self._codes[query] ^ pattern[node]) & mask[node]
        distances += np.bitwise_count(diff_bits)
        return children[:, (distances <= max_distance) & (diff_bits & self._fixed == 0)]
