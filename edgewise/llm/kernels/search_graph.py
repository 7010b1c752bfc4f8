"""A robustly pruned directed graph for maximum inner product search (Subramanya et al., 2019).

Adjacency lists are stored as a matrix with one row per vector, padded with the row's own index.
Vectors are expected to be shuffled, single precision and of moderate magnitude.
"""

from __future__ import annotations

import numpy as np

_CHUNK_SIZE = 256
_BATCH_GROWTH = 1.5

# Each beam entry packs a score, a node ID and a flag into one integer that sorts by score.
_UNEXPANDED_FLAG = 1
_EMPTY_ENTRY = np.iinfo(np.int64).min


def build(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in growing batches, with up to ``max_degree`` edges plus a ring edge per node.

    A greedy search of the current graph finds candidate neighbours for each new vector, and pruning
    selects a diverse subset. Each neighbour gets a reverse edge and is pruned again. The last edge
    links to the next vector, forming a ring that connects all clusters and keeps every node reachable.
    """
    nodes = np.arange(len(vectors), dtype=np.int32)
    graph = np.repeat(nodes[:, None], max_degree, axis=1)
    num_inserted = 1
    while num_inserted < len(vectors):
        batch = nodes[num_inserted : int(_BATCH_GROWTH * num_inserted) + 1]
        for points in pieces(batch):
            candidates = beam_search(
                vectors[:num_inserted],
                graph[:num_inserted],
                vectors[points],
                beam_width,
            )
            candidates = np.where(candidates < 0, points[:, None], candidates)
            graph[points] = robust_prune(vectors, points, candidates, max_degree, alpha)
        _add_reverse_edges(vectors, graph, batch, alpha)
        num_inserted += len(batch)
    return np.column_stack([graph, np.roll(nodes, -1)])


def robust_prune(
    vectors: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each point's highest-scoring candidates, skipping occluded ones.

    A candidate is occluded if it is ``alpha`` times closer to a selected neighbour than to the point.
    """
    scores = _compute_scores(vectors, candidates, vectors[points])
    order = np.argsort(-scores, axis=1)
    candidates, scores = (np.take_along_axis(x, order, 1) for x in (candidates, scores))
    candidate_vecs = vectors[candidates]
    sq_norms = np.einsum("pcd,pcd->pc", candidate_vecs, candidate_vecs)
    sq_distances = (
        sq_norms - 2 * scores + np.square(vectors[points]).sum(axis=1, keepdims=True)
    )
    # Compare squared distances, rearranged so the occluding candidate's terms are all on one side.
    proximity = (
        candidate_vecs @ candidate_vecs.transpose(0, 2, 1) - sq_norms[:, :, None] / 2
    )
    occludes = (
        proximity >= ((sq_norms - sq_distances / np.float32(alpha**2)) / 2)[:, None, :]
    )
    selected = candidates != points[:, None]
    for col in range(candidates.shape[1] - 1):
        selected[:, col + 1 :] &= ~(
            selected[:, col, None] & occludes[:, col, col + 1 :]
        )

    slots = np.cumsum(selected, axis=1) - 1
    rows, cols = np.nonzero(selected & (slots < max_degree))
    edges = np.repeat(points[:, None], max_degree, axis=1)
    edges[rows, slots[rows, cols]] = candidates[rows, cols]
    return edges


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found for each query, padded with -1.

    Each search starts from the first few vectors and expands the best unexpanded node in its beam
    until none remain. The search is exhaustive if the beam is as wide as the graph.
    """
    num_nodes, degree = graph.shape
    beam_width, active = min(beam_width, num_nodes), np.arange(len(queries))
    seen = np.zeros(len(queries) * num_nodes, bool)
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    results = np.empty_like(beams)
    neighbours = np.broadcast_to(
        np.arange(min(degree, num_nodes)), (len(queries), min(degree, num_nodes))
    )
    while len(active):
        flat_indices = active[:, None] * num_nodes + neighbours
        entries = _encode_beam_entries(
            _compute_scores(vectors, neighbours, queries), neighbours
        )
        entries[seen[flat_indices]] = _EMPTY_ENTRY
        seen[flat_indices] = True
        beams = np.sort(np.hstack([beams, entries]), axis=1)[:, : -beam_width - 1 : -1]

        cols = (beams & _UNEXPANDED_FLAG).argmax(axis=1)
        best = beams[np.arange(len(active)), cols]
        beams[np.arange(len(active)), cols] = best & ~_UNEXPANDED_FLAG
        if not (is_active := best & _UNEXPANDED_FLAG == 1).all():
            results[active[~is_active]] = beams[~is_active]
            active, beams, best, queries = (
                x[is_active] for x in (active, beams, best, queries)
            )
        neighbours = graph[_decode_node_ids(best)]
    return np.where(results == _EMPTY_ENTRY, -1, _decode_node_ids(results))


def pieces(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into chunks small enough for one batched search."""
    return [
        rows[start : start + _CHUNK_SIZE] for start in range(0, len(rows), _CHUNK_SIZE)
    ]


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    max_degree = graph.shape[1]
    # Flatten by column, so a target with too many new edges keeps the sources that rank it highest.
    targets = graph[batch].T.ravel()
    sources = np.tile(batch, max_degree)
    order = np.flatnonzero(targets != sources)
    order = order[np.argsort(targets[order], kind="stable")]
    points, offsets, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    slots = np.arange(len(order)) - offsets[rows]
    within_limit = slots < max_degree
    reverse_edges = np.repeat(points[:, None], max_degree, axis=1)
    reverse_edges[rows[within_limit], slots[within_limit]] = sources[
        order[within_limit]
    ]
    counts = np.bincount(rows[within_limit])
    for chunk in pieces(np.argsort(counts)):
        candidates = np.hstack(
            [graph[points[chunk]], reverse_edges[chunk, : counts[chunk[-1]]]]
        )
        graph[points[chunk]] = robust_prune(
            vectors, points[chunk], candidates, max_degree, alpha
        )


def _compute_scores(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = np.ascontiguousarray(scores).view(np.int32)
    sortable_bits = bits ^ ((bits >> 31) & 0x7FFFFFFF)
    return (sortable_bits.astype(np.int64) << 32) | (nodes << 1) | _UNEXPANDED_FLAG


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
