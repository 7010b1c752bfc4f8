"""Reduce the edges found in one shard to a spanning forest."""

from __future__ import annotations

import numpy as np

_MAX_CHILDREN = 48


class UnionFind:
    """Disjoint sets over ``range(size)``, with batched unions."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair; afterwards ``roots`` holds each set's smallest member."""
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def parents(self) -> np.ndarray:
        """Return parent pointers forming a shallow tree per set, with each root its own parent.

        Fan-out is capped because a star would make the root a hot key.
        """
        order = np.argsort(self.roots, kind="stable")
        set_starts = np.searchsorted(self.roots[order], self.roots[order])
        parents = np.empty_like(order)
        parents[order] = order[
            set_starts + (np.arange(len(order)) - set_starts) // _MAX_CHILDREN
        ]
        return parents
