"""A flat proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

The graph is stored as a matrix with one row of neighbour indices per point. Empty slots hold the
sentinel ``len(points)``. Search steps are vectorized across all queries in a batch.
"""

from __future__ import annotations

import numpy as np

from assaylake.llm.arrays import enumerate_segments

_BATCH = 256
_EXPANDED_PER_STEP = 4


def find_medoid(points: np.ndarray) -> int:
    return int(np.argmax(points @ points.sum(axis=0)))


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the graph in geometrically growing batches: search from the medoid, prune, and add reverse edges."""
    n = len(points)
    graph = np.full((n, degree), n)
    entry_point = find_medoid(points)
    order = np.random.default_rng(seed).permutation(n)
    n_inserted = 0
    while n_inserted < n:
        batch = order[n_inserted : n_inserted + min(max(n_inserted // 2, 1), _BATCH)]
        candidates = greedy_search(
            points, graph, points[batch], np.full((len(batch), 1), entry_point), beam
        )
        # Points in the same batch are not yet reachable through the graph, so compare them directly.
        batch_neighbours = batch[
            np.argsort(-points[batch] @ points[batch].T, axis=1)[:, :_EXPANDED_PER_STEP]
        ]
        graph[batch] = robust_prune(
            points,
            batch,
            np.hstack([candidates, batch_neighbours, graph[batch]]),
            degree,
            alpha,
        )
        _add_reverse_edges(points, graph, batch, alpha)
        n_inserted += len(batch)
    return np.hstack([graph, _build_reachability_edges(points, graph[:, 0])])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    A first pass with a factor of one gives priority to edges that point in different directions.
    """
    n, rows = len(points), np.arange(len(nodes))
    candidates = _deduplicate_neighbours(
        np.where(candidates == nodes[:, None], n, candidates), n
    )
    vectors = points.take(candidates, axis=0, mode="clip")
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distance = np.where(
        candidates < n,
        np.maximum(1 - (vectors @ points[nodes, :, None])[:, :, 0], 1e-9),
        np.inf,
    )
    pairwise_distance = 1 - vectors @ vectors.mT
    distance_to_selected = np.full(distance.shape, np.inf, np.float32)
    selected = np.full((len(nodes), degree), n)
    n_selected = np.zeros(len(nodes), int)
    for factor in (1, alpha**2):
        while True:
            eligible_distance = np.where(
                factor * distance_to_selected > distance, distance, np.inf
            )
            best = eligible_distance.argmin(axis=1)
            active = rows[
                np.isfinite(eligible_distance[rows, best]) & (n_selected < degree)
            ]
            if not len(active):
                break
            best = best[active]
            selected[active, n_selected[active]] = candidates[active, best]
            n_selected[active] += 1
            distance[active, best] = np.inf
            distance_to_selected[active] = np.minimum(
                distance_to_selected[active], pairwise_distance[active, best]
            )
    return selected


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest visited points per query, searching until the whole beam is expanded."""
    n = len(points)
    graph = np.vstack([graph, np.full(graph.shape[1], n)])
    visited = np.zeros((len(queries), n + 1), bool)
    visited[:, n] = True
    result = np.full((len(queries), beam), n)
    active = np.arange(len(queries))
    nodes = result.copy()
    frontier = entry_points
    scores = np.full(nodes.shape, -np.inf, np.float32)
    pending = np.zeros(nodes.shape, bool)
    while len(active):
        frontier = _deduplicate_neighbours(
            np.where(visited[active[:, None], frontier], n, frontier), n
        )
        visited[active[:, None], frontier] = True
        similarities = (
            points.take(frontier, axis=0, mode="clip") @ queries[active, :, None]
        )[:, :, 0]
        scores = np.hstack([scores, np.where(frontier < n, similarities, -np.inf)])
        best = (np.arange(len(active))[:, None], np.argsort(-scores, axis=1)[:, :beam])
        scores = scores[best]
        nodes = np.hstack([nodes, frontier])[best]
        pending = np.hstack([pending, frontier < n])[best]
        result[active] = nodes
        has_pending = pending.any(axis=1)
        active = active[has_pending]
        scores = scores[has_pending]
        nodes = nodes[has_pending]
        pending = pending[has_pending]
        expanded = pending & (pending.cumsum(axis=1) <= _EXPANDED_PER_STEP)
        pending &= ~expanded
        neighbours = graph[
            np.sort(np.where(expanded, nodes, n))[:, :_EXPANDED_PER_STEP]
        ]
        frontier = neighbours.reshape(len(active), neighbours.shape[1] * graph.shape[1])
    return result


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of the points in range of each query: run a greedy search, then expand every match."""
    n = len(points)
    visited, frontier = np.zeros((2, len(queries), n + 1), bool)
    visited[:, n] = True
    in_range = np.zeros((len(queries), n), bool)
    frontier[
        np.arange(len(queries))[:, None],
        greedy_search(points, graph, queries, entry_points, beam),
    ] = True
    while (frontier := frontier & ~visited).any():
        visited |= frontier
        query_idx, point_idx = np.nonzero(
            filter_by_cosine(frontier[:, :n], queries, points, min_cosine)
        )
        in_range[query_idx, point_idx] = True
        for neighbours in graph.T:
            frontier[query_idx, neighbours[point_idx]] = True
    return in_range


def filter_by_cosine(
    pair_mask: np.ndarray, queries: np.ndarray, points: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Restrict a mask of (query, point) pairs to those with cosine similarity of at least ``min_cosine``."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    is_similar = np.zeros_like(pair_mask)
    is_similar[np.ix_(rows, columns)] = queries[rows] @ points[columns].T >= min_cosine
    return pair_mask & is_similar


def build_neighbour_matrix(
    sources: np.ndarray, targets: np.ndarray, n_sources: int, sentinel: int
) -> np.ndarray:
    """Convert an edge list sorted by ascending source to a neighbour matrix padded with ``sentinel``."""
    _, columns = enumerate_segments(np.bincount(sources, minlength=n_sources))
    matrix = np.full((n_sources, columns.max(initial=0) + 1), sentinel)
    matrix[sources, columns] = targets
    return matrix


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    n, degree = graph.shape
    row, column = np.nonzero(graph[batch] < n)
    targets, target_idx = np.unique(graph[batch[row], column], return_inverse=True)
    order = np.lexsort((column, target_idx))
    in_neighbours = build_neighbour_matrix(
        target_idx[order], batch[row[order]], len(targets), n
    )[:, :degree]
    candidates = _deduplicate_neighbours(
        np.hstack([graph[targets], in_neighbours]), n, least_width=degree + 1
    )
    exceeds_degree = candidates[:, degree] < n
    graph[targets] = candidates[:, :degree]
    graph[targets[exceeds_degree]] = robust_prune(
        points, targets[exceeds_degree], candidates[exceeds_degree], degree, alpha
    )
    similarities = (
        points.take(graph[targets], axis=0, mode="clip") @ points[targets, :, None]
    )[:, :, 0]
    nearest_first = np.argsort(
        np.where(graph[targets] < n, -similarities, np.inf), axis=1
    )
    graph[targets] = np.take_along_axis(graph[targets], nearest_first, axis=1)


def _build_reachability_edges(points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Build two extra edges per point so each stays reachable from its nearest neighbour after pruning.

    Points that share a nearest neighbour form a linked list starting at that neighbour, closest first.
    """
    n = len(points)
    order = np.lexsort(
        (-np.vecdot(points, points.take(nearest, axis=0, mode="clip")), nearest)
    )
    edges = np.full((n + 1, 2), n)
    edges[nearest[order[::-1]], 0] = order[::-1]
    edges[order[:-1], 1] = np.where(
        nearest[order[1:]] == nearest[order[:-1]], order[1:], n
    )
    return edges[:n]


def _deduplicate_neighbours(
    nodes: np.ndarray, sentinel: int, least_width: int = 1
) -> np.ndarray:
    """Deduplicate and left-align each row, then trim padding-only columns beyond ``least_width``."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    nodes.sort(axis=1)
    return nodes[:, : max((nodes < sentinel).any(axis=0).sum(), least_width)]
