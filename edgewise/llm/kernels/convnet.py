"""A small convolutional text classifier over hashed words, in NumPy."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from zlib import crc32

import numpy as np

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
STEM_BYTES = (4, 6)
PEAKS = 3

_REACH = max(WIDTHS)
_BUCKET_BITS = 20
_PLACES_AT_ONCE = 8192
_BATCH = 32
_DENSE_RATE = 0.02
_EMBEDDING_RATE = 0.5
_DECAY = 1e-3
_EVIDENCE_PASSES = 8

_STEM_MASKS = np.array([256**length - 1 for length in STEM_BYTES], np.uint64)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_WIDE_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def hashed_words(text: str) -> np.ndarray:
    """Return one row per word: its hash and the hashes of its stems, which inflections share."""
    text = text.lower() if text.isascii() else _WIDE_PUNCTUATION.sub(" ", text.lower())
    words = text.encode().translate(_WORD_BYTES).split()
    hashes = np.empty((len(words), 1 + len(STEM_BYTES)), np.uint32)
    hashes[:, 0] = np.fromiter(map(crc32, words), np.uint32, len(words))
    hashes[:, 1:] = (
        (np.array(words, "S8").view("<u8")[:, None] & _STEM_MASKS) * _MIXER
    ) >> 32
    return hashes


@dataclass
class ConvNet:
    """A text CNN with embeddings, multi-width filters, global k-max pooling and a logistic output.

    Pooling keeps each filter's top k activations to distinguish an isolated word from a pattern.
    ``buckets`` maps a hash to its embedding row and ``owners`` stores each row's full hash, so an
    unknown hash that collides in the same bucket gets the zero vector in row 0 instead.
    ``trained_on`` holds the ids of the training examples, whose scores don't generalize.
    """

    buckets: np.ndarray
    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trained_on: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each text of hashed words.

        The convolution runs in fixed-size chunks to bound its memory use on long texts.
        """
        rows, starts = self._lined_up(texts)
        top_k = np.full(
            (len(texts), PEAKS, len(self.filters)), -np.inf, self.filters.dtype
        )
        for low, high in pairwise([*range(0, starts[-1], _PLACES_AT_ONCE), starts[-1]]):
            first = np.searchsorted(starts, low, "right") - 1
            end = np.searchsorted(starts, high)
            activations = self._convolve(self._embed(rows[low : high + _REACH - 1]))
            _, values = _k_max_pool(
                activations, starts[first : end + 1].clip(low, high) - low
            )
            top_k[first:end] = -np.sort(-np.hstack([top_k[first:end], values]), axis=1)[
                :, :PEAKS
            ]
        return self._classify(top_k)[1]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = self.buckets.take(hashes >> (32 - _BUCKET_BITS))
        return np.where(self.owners.take(rows) == hashes, rows, 0)

    def _lined_up(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return all embedding rows, padded so no filter spans two texts, and the text offsets."""
        padding = np.zeros((_REACH - 1, 1 + len(STEM_BYTES)), np.uint32)
        rows = self._rows(
            np.concatenate([*(x for t in texts for x in (padding, t)), padding])
        )
        return rows, np.cumsum([0, *(len(text) + len(padding) for text in texts)])

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, 0) for column in rows.T)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        out_len = len(vectors) - _REACH + 1
        windows = np.concatenate(
            [vectors[tap : tap + out_len] for tap in range(_REACH)], axis=1
        )
        return self.filters.reshape(len(self.filters), -1) @ windows.T

    def _classify(self, top_k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(top_k + self.filter_biases, 0)
        logits = ((pooled * self.weights).sum(axis=(1, 2)) + self.bias).astype(
            np.float64
        )
        return pooled, 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return (dense gradients, embedding rows, row gradients) for the weighted log loss.

        Gradients flow only through the positions selected by k-max pooling.
        """
        rows, starts = self._lined_up(texts)
        vectors = self._embed(rows)
        top_indices, top_k = _k_max_pool(self._convolve(vectors), starts)
        pooled, scores = self._classify(top_k)
        d_logits = ((scores - labels) * sample_weights / sample_weights.sum())[
            :, None, None
        ]
        d_top_k = d_logits * self.weights * (pooled > 0)
        indices = top_indices[..., None] + np.arange(_REACH)
        grads = {
            "filters": np.einsum("tpf,tpfrd->frd", d_top_k, vectors[indices])
            * _build_filter_mask(),
            "filter_biases": d_top_k.sum(axis=(0, 1)),
            "weights": (d_logits * pooled).sum(axis=0),
            "bias": d_logits.sum(),
        }
        d_vectors = (d_top_k[..., None, None] * self.filters).reshape(-1, DIMENSIONS)
        return grads, rows[indices].ravel(), np.repeat(d_vectors, rows.shape[1], axis=0)


def _k_max_pool(
    activations: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top k activations, shaped (text, rank, filter)."""
    filter_ids = np.arange(len(activations))
    indices = np.empty((len(starts) - 1, PEAKS, len(filter_ids)), np.int64)
    values = np.empty(indices.shape, activations.dtype)
    for rank in range(PEAKS):
        indices[:, rank] = [
            a + activations[:, a:b].argmax(axis=1) for a, b in pairwise(starts)
        ]
        values[:, rank] = activations[filter_ids, indices[:, rank]]
        activations[filter_ids, indices[:, rank]] = -np.inf
    return indices, values


def fit(
    texts: Sequence[np.ndarray], labels: np.ndarray, base_rate: float, steps: int
) -> ConvNet:
    """Train on class-balanced batches, reweighted to match the positive ``base_rate``.

    If either class has no examples, the model predicts the base rate for every text.
    """
    rng = np.random.default_rng(0)
    net = _initialize_net(texts, labels, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments: dict[str, tuple] = {}
    sample_weights = np.repeat([1 - base_rate, base_rate], _BATCH // 2)
    net.bias += np.log(base_rate / (1 - base_rate))
    if not all(map(len, class_indices)):
        net.weights[:], steps = 0, 0
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH // 2) for indices in class_indices]
        )
        grads, rows, d_rows = net.gradients(
            [texts[i] for i in batch], labels[batch], sample_weights
        )
        for name in ("filters", "weights"):
            grads[name] += _DECAY * getattr(net, name)
        lr_scale = 1 - (step - 1) / steps
        for name, grad in grads.items():
            mean, sq_sum = moments.get(name, (0.0, 0.0))
            mean, sq_sum = moments[name] = (
                0.9 * mean + 0.1 * grad,
                0.99 * sq_sum + grad**2,
            )
            denom = np.sqrt(0.01 * sq_sum / (1 - 0.99**step)) + 1e-4
            getattr(net, name)[:] -= lr_scale * _DENSE_RATE * mean / denom
        np.subtract.at(
            net.embeddings,
            rows,
            (lr_scale * _EMBEDDING_RATE * d_rows).astype(np.float32),
        )
        net.embeddings[0] = 0
    return net


def _build_filter_mask() -> np.ndarray:
    """Build a mask of the window positions that fall within each filter's width."""
    return (np.arange(_REACH) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None])[
        :, :, None
    ]


def _initialize_net(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize random weights, setting each embedding's first dimension to its evidence score.

    Max pooling only updates the words it selects, so rare predictive words need this warm start.
    """
    text_hashes = [np.unique(text) for text in texts]
    padding = np.zeros(1, np.uint32)
    hashes, doc_freqs = np.unique(
        np.concatenate([padding, *text_hashes]), return_counts=True
    )
    positives = [
        np.searchsorted(hashes, h) for h, label in zip(text_hashes, labels) if label
    ]
    evidence = _estimate_word_evidence(positives, doc_freqs)

    vocab = np.flatnonzero((doc_freqs > 1) & (hashes != 0))
    vocab = vocab[np.lexsort([-doc_freqs[vocab], -evidence[vocab]])]
    bucket_ids, first_indices = np.unique(
        hashes[vocab] >> (32 - _BUCKET_BITS), return_index=True
    )
    vocab = np.concatenate([[0], vocab[first_indices]])
    buckets = np.zeros(1 << _BUCKET_BITS, np.int32)
    buckets[bucket_ids] = np.arange(1, len(vocab))

    embeddings = rng.normal(0, 0.02, (len(vocab), DIMENSIONS))
    embeddings[:, 0] = evidence[vocab]
    embeddings[0] = 0
    filters = rng.normal(0, 0.2, (len(_build_filter_mask()), _REACH, DIMENSIONS))
    filters[:, 0, 0] += 1
    weights = np.full((PEAKS, len(filters)), 0.1)
    params = (
        filters * _build_filter_mask(),
        np.zeros(len(filters)),
        weights,
        np.zeros(1),
    )
    return ConvNet(
        buckets, hashes[vocab], *(x.astype(np.float32) for x in (embeddings, *params))
    )


def _estimate_word_evidence(
    positives: list[np.ndarray], doc_freqs: np.ndarray
) -> np.ndarray:
    """Score from 0 to 1 how strongly each word alone predicts a positive label.

    Fits a noisy-OR model by iteratively attributing each positive label to the text's words, so a
    word that only co-occurs with the real cause is explained away. A word seen in just one positive
    text scores zero.
    """
    if not positives:
        return np.zeros(len(doc_freqs))
    word_ids = np.concatenate(positives)
    text_ids = np.repeat(np.arange(len(positives)), list(map(len, positives)))
    positive_counts = np.bincount(word_ids, minlength=len(doc_freqs))
    probs = positive_counts / (doc_freqs + 2)
    for _ in range(_EVIDENCE_PASSES):
        text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-probs[word_ids])))
        probs = probs * np.bincount(
            word_ids, 1 / (text_probs[text_ids] + 0.01), len(doc_freqs)
        )
        probs = np.minimum(probs / (doc_freqs + 1), 0.99)
    return np.sqrt(probs) * (1 - 1 / np.maximum(positive_counts, 1)) ** 2
