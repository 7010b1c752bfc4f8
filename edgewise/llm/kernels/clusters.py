"""Overlapping clustering of unit vectors, with codebooks that stay small for any cell count."""

from __future__ import annotations

from math import ceil

import numpy as np

_MAX_CENTROIDS = 256
_K_MEANS_ITERATIONS = 6


def fit_codebooks(sample: np.ndarray, shares: float, overlap: int) -> list[np.ndarray]:
    """Fit codebooks so that each cell receives about ``1 / shares`` of the vectors.

    A single k-means codebook covers a few hundred cells. Beyond that, product quantization is used:
    dimensions are assigned round-robin to several codebooks, and a cell combines one centroid from
    each. The sample is mean-centred because real embeddings are concentrated in a narrow cone; the
    last column of each codebook holds the offset that corrects for the centring.
    """
    num_books = 1
    while (
        overlap * shares ** (1 / num_books) > _MAX_CENTROIDS
        and num_books < sample.shape[1]
    ):
        num_books += 1
    num_centroids = min(ceil(overlap * shares ** (1 / num_books)), _MAX_CENTROIDS)
    return [
        _fit_k_means(sample[:, i::num_books], num_centroids) for i in range(num_books)
    ]


def find_nearest_cells(
    vectors: np.ndarray, codebooks: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return each vector's cell ids, combining its ``overlap`` nearest centroids per codebook."""
    cells = np.zeros((len(vectors), 1), np.int64)
    for i, centroids in enumerate(codebooks):
        similarity = (
            vectors[:, i :: len(codebooks)] @ centroids[:, :-1].T - centroids[:, -1]
        )
        nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :overlap]
        cells = (cells[:, :, None] * len(centroids) + nearest[:, None, :]).reshape(
            len(vectors), -1
        )
    return cells


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow; zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _fit_k_means(sample: np.ndarray, k: int) -> np.ndarray:
    mean = sample.mean(axis=0)
    sample = sample - mean
    # Seeding from the sample would put many centroids in a large near-duplicate group and split it.
    centroids = normalize_rows(
        np.random.default_rng(0).normal(size=(k, sample.shape[1]))
    )
    for _ in range(_K_MEANS_ITERATIONS):
        sums = 1e-6 * centroids
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = normalize_rows(sums)
    return np.column_stack([centroids, centroids @ mean])
