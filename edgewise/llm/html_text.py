"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.llm.kernels.page_lines import Line, MarkupHint, parse_visible_lines
from edgewise.llm.tasks import declared, map_slices

# The weight of link text relative to other text, and the cap on a line's text-to-tag ratio.
LINK_SHARE = 0.25
HIGHEST_RATIO = 200
# Ratio (multiplier, bonus) per markup hint. The bonus applies only to lines with non-link text.
ADJUSTMENTS = {
    MarkupHint.NONE: (1, 0),
    MarkupHint.DECLARED: (1, 24),
    MarkupHint.OUTSIDE: (0.02, 0),
    MarkupHint.REPLY: (0, 0),
    MarkupHint.FURNITURE: (0, 0),
}

# The Gaussian kernel's standard deviation and radius, in lines.
SPREAD = 4
REACH = 3 * SPREAD

_OFFSETS = np.arange(1, REACH + 1)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and its length ``n_chars``.

    The text has one line per block, in page order, with character references decoded and whitespace
    collapsed. Each page is parsed independently and in full, without a shuffle. Null ids, null urls
    and duplicate rows are preserved, and other columns are ignored. A page that is null, empty or
    only boilerplate and links yields empty text. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts = [
            main_text(html.decode(errors="replace"))
            for html in batch["html"].to_pylist()
        ]
        return [batch["page_id"], batch["url"], texts, list(map(len, texts))]

    rows = pages.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(html, '')) AS html"
    )
    schema = f"{declared(rows, 'page_id', 'url')}, text string, n_chars long"
    return map_slices(rows, extract_batch, schema, heavy="html")


def main_text(html: str) -> str:
    """Return the lines of a page whose smoothed ratios fall into the dense cluster.

    Every dense region is kept, however small, along with gaps inside it such as tables or lists.
    """
    lines = parse_visible_lines(html)
    if not any(line.prose and ADJUSTMENTS[line.mark][0] for line in lines):
        return ""
    density = smoothed(compute_text_tag_ratios(lines), lines)
    is_dense = density >= find_cluster_threshold(
        density, [len(line.text) for line in lines]
    )
    return "\n".join(
        line.text for line in compress(lines, fill_content_gaps(is_dense, lines))
    )


def compute_text_tag_ratios(lines: Sequence[Line]) -> np.ndarray:
    """Compute each line's characters per tag, on a log scale.

    A heading scores at least as high as the next scored line.
    """
    scores, next_score = np.zeros(len(lines)), 0.0
    for i, line in reversed(list(enumerate(lines))):
        multiplier, bonus = ADJUSTMENTS[line.mark]
        if multiplier:
            weighted_chars = line.prose + LINK_SHARE * (len(line.text) - line.prose)
            ratio = min(weighted_chars / max(line.tags, 1), HIGHEST_RATIO)
            score = log1p(multiplier * ratio + (bonus if line.prose else 0))
            scores[i] = next_score = max(score, next_score) if line.heading else score
    return scores


def smoothed(values: np.ndarray, lines: Sequence[Line]) -> np.ndarray:
    """Smooth the values with a Gaussian kernel over both line distance and DOM tree distance.

    Tree distance sums two lines' depths below their common ancestor. A short paragraph thus picks
    up the density of its siblings, while an adjacent menu in its own element is barely affected.
    """
    num_lines = len(lines)
    depths, min_depths = np.array([(line.depth, line.valley) for line in lines]).T
    next_indices = np.arange(num_lines)[:, None] + _OFFSETS
    in_bounds, next_indices = next_indices < num_lines, np.minimum(
        next_indices, num_lines - 1
    )
    tree_distances = (
        depths[:, None]
        + depths[next_indices]
        - 2 * np.minimum.accumulate(min_depths[next_indices], axis=1)
    )
    weights = in_bounds * np.exp(-0.5 * (tree_distances**2 + (_OFFSETS / SPREAD) ** 2))

    def apply_kernel(signal: np.ndarray) -> np.ndarray:
        preceding_sums = np.bincount(
            next_indices.ravel(), (weights * signal[:, None]).ravel(), num_lines
        )
        return signal + preceding_sums + (weights * signal[next_indices]).sum(axis=1)

    return apply_kernel(values) / apply_kernel(np.ones(num_lines))


def find_cluster_threshold(
    values: Sequence[float], weights: Sequence[float] | float = 1
) -> float:
    """Return the dense cluster's lowest value in the two-means split that minimizes squared error.

    The sparse cluster's centroid is fixed at zero, so a text-only page isn't split in two.
    """
    order = np.argsort(values)[::-1]
    values, weights = (
        np.broadcast_to(array, order.shape)[order] for array in (values, weights)
    )
    return values[np.argmax(np.cumsum(weights * values) ** 2 / np.cumsum(weights))]


def fill_content_gaps(is_dense: np.ndarray, lines: Sequence[Line]) -> list[bool]:
    """Extend the mask to non-boilerplate lines between two dense lines.

    A gap is filled only if it never leaves the container of one of the two lines.
    """
    is_content = is_dense.tolist()
    for start, end in pairwise(np.flatnonzero(is_dense).tolist()):
        min_depth = min(line.valley for line in lines[start + 1 : end + 1])
        if min_depth in (lines[start].depth, lines[end].depth):
            for i in range(start + 1, end):
                is_content[i] = lines[i].mark is not MarkupHint.FURNITURE
    return is_content
