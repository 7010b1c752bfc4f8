"""A flat proximity graph over one shard's unit vectors, with robust pruning and range search.

Adjacency lists are stored as a matrix with one row per vector, padded with -1.
"""

from __future__ import annotations

import numpy as np

_ALPHA = 1.2
_POINTS_PER_CHUNK = 256


def find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build(vectors: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Build the graph by inserting vectors in batches of doubling size, starting from the medoid.

    Each new vector's neighbours come from searching the current graph and robustly pruning the
    expanded nodes. Reverse edges are then added, and nodes that exceed ``max_degree`` are pruned.
    """
    num_nodes = len(vectors)
    medoid = find_medoid(vectors)
    graph = np.full((num_nodes, max_degree), -1)
    insert_order = np.random.default_rng(0).permutation(
        np.delete(np.arange(num_nodes), medoid)
    )
    for batch in np.split(
        insert_order, 2 ** np.arange((len(insert_order) - 1).bit_length())
    ):
        for points in _split_into_chunks(batch):
            entry_points = np.full((len(points), 1), medoid)
            expanded = _greedy_search(
                vectors, graph, vectors[points], entry_points, beam_width
            )
            graph[points] = robust_prune(vectors, points, expanded, max_degree)
        _add_reverse_edges(vectors, graph, batch)
    return graph


def robust_prune(
    vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select each point's nearest candidates, skipping any much closer to a selected neighbour."""
    distances = 1 - _compute_similarities(vectors, candidates, vectors[points])
    order = np.argsort(distances, axis=1, kind="stable")
    candidates, distances = (
        np.take_along_axis(x, order, 1) for x in (candidates, distances)
    )
    candidate_vecs = vectors[candidates]
    occludes = (
        _ALPHA**2 * (1 - candidate_vecs @ candidate_vecs.transpose(0, 2, 1))
        <= distances[:, None, :]
    )
    selected = candidates >= 0
    for col in range(candidates.shape[1]):
        selected[:, col + 1 :] &= ~(
            occludes[:, col, col + 1 :] & selected[:, col, None]
        )
    return _compact_rows(np.where(selected, candidates, -1), max_degree)


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
    beam_width: int,
    own_nodes: bool = False,
) -> np.ndarray:
    """Return a query-by-vector mask of the matches found at or above ``min_similarity``.

    A greedy search from the medoid locates the query's neighbourhood. A breadth-first search then
    follows edges in both directions until it finds no more vectors in range. If ``own_nodes`` is
    set, the queries are the graph's vectors, and each also uses its own node as an entry point.
    """
    sources, cols = np.nonzero(graph >= 0)
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[sources, graph[sources, cols]] = adjacency[
        graph[sources, cols], sources
    ] = True
    matches = np.zeros((len(queries), len(vectors)), bool)
    medoid = find_medoid(vectors)
    for chunk in _split_into_chunks(np.arange(len(queries))):
        query_nodes = np.where(own_nodes & (chunk != medoid), chunk, -1)
        entry_points = np.stack([np.full(len(chunk), medoid), query_nodes], axis=1)
        expanded = _greedy_search(
            vectors, graph, queries[chunk], entry_points, beam_width
        )
        rows, cols = np.nonzero(
            _compute_similarities(vectors, expanded, queries[chunk]) >= min_similarity
        )
        frontier = np.zeros((len(chunk), len(vectors)), bool)
        frontier[rows, expanded[rows, cols]] = True
        while len(nodes := np.flatnonzero(frontier.any(axis=0))):
            matches[chunk] |= frontier
            edge_counts = frontier[:, nodes].astype(np.float32) @ adjacency[
                nodes
            ].astype(np.float32)
            frontier = (edge_counts > 0) & ~matches[chunk]
            for row in np.flatnonzero(frontier.any(axis=1)):
                neighbours = np.flatnonzero(frontier[row])
                frontier[row, neighbours] = (
                    vectors[neighbours] @ queries[chunk[row]] >= min_similarity
                )
    return matches


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int, max_degree: int
) -> np.ndarray:
    """Return the first ``max_degree`` targets of each source. Edges must be sorted by source."""
    cols = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((num_nodes, max_degree), -1)
    within_limit = cols < max_degree
    graph[sources[within_limit], cols[within_limit]] = targets[within_limit]
    return graph


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first beam search for each query and return the expanded nodes."""
    query_ids = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = seen[query_ids[:, None], entry_points] = True
    nodes = _compact_rows(entry_points, beam_width)
    scores = _compute_similarities(vectors, nodes, queries)
    unexpanded = nodes >= 0
    expanded = []
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = np.where(unexpanded[active], scores[active], -np.inf).argmax(axis=1)
        unexpanded[active, best] = False
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = nodes[active, best]

        neighbours = graph[nodes[active, best]]
        neighbours = np.where(seen[active[:, None], neighbours], -1, neighbours)
        seen[active[:, None], neighbours] = True
        all_scores = np.hstack(
            [
                scores[active],
                _compute_similarities(vectors, neighbours, queries[active]),
            ]
        )
        top_k = (
            query_ids[: len(active), None],
            np.argpartition(-all_scores, beam_width - 1, axis=1)[:, :beam_width],
        )
        scores[active] = all_scores[top_k]
        nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
        unexpanded[active] = np.hstack([unexpanded[active], neighbours >= 0])[top_k]
    return np.stack(expanded, axis=1)


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    max_degree = graph.shape[1]
    rows, cols = np.nonzero(graph[batch] >= 0)
    targets = graph[batch][rows, cols]
    # Neighbours are sorted nearest first, so a target with too many new edges keeps the closest.
    order = np.lexsort([cols, targets])
    candidates = np.hstack(
        [
            graph,
            build_adjacency(targets[order], batch[rows[order]], len(graph), max_degree),
        ]
    )
    graph[:] = _compact_rows(candidates, max_degree)
    for points in _split_into_chunks(
        np.flatnonzero((candidates >= 0).sum(axis=1) > max_degree)
    ):
        graph[points] = robust_prune(vectors, points, candidates[points], max_degree)


def _compute_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0, (vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _compact_rows(nodes: np.ndarray, width: int) -> np.ndarray:
    """Move padding to the end of each row, and pad or truncate to ``width`` columns."""
    nodes = np.hstack([nodes, np.full((len(nodes), width), -1)])
    return np.take_along_axis(
        nodes, np.argsort(nodes < 0, axis=1, kind="stable")[:, :width], 1
    )


def _split_into_chunks(points: np.ndarray) -> list[np.ndarray]:
    return [
        points[i : i + _POINTS_PER_CHUNK]
        for i in range(0, len(points), _POINTS_PER_CHUNK)
    ]
