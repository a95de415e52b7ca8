"""An M-tree index (Ciaccia, Patella and Zezula, 1997) over vectors of equal norm.

The vectors lie on a sphere, so nearest neighbour search is equivalent to maximum inner product
search. Queries traverse the tree in batches, so each page costs one matrix multiplication.
"""

import heapq
from typing import NamedTuple

import numpy as np

from tillflow.llm.arrays import ranges

_FANOUT = 16
# Widen bounds by this fraction of the vector norms, well above any floating-point rounding error.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """The entries of a tree node. ``refs`` holds vector ids in a leaf, and page ids otherwise."""

    leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray  # covering radius of each entry's subtree
    parent_distances: (
        np.ndarray
    )  # distance from each entry to the parent routing object


class TopKNeighbours:
    """Running top ``k`` neighbours per query in a batch, by highest score and then lowest id.

    A candidate must beat the query's threshold in ``floors``, which starts as its ``k``-th best
    result from other searches.
    """

    def __init__(
        self,
        k: int,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
    ):
        self._k, self._own_ids = k, query_ids
        self.floors = thresholds.copy()
        self._floor_ids = threshold_ids.copy()
        self._hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unranked = 0
        self.scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the candidates in a score matrix that beat the thresholds, excluding self-matches."""
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        query_indices = query_indices[rows]
        ids = ids[columns]
        scores = scores[rows, columns]
        is_better = (scores > self.floors[query_indices]) | (
            ids < self._floor_ids[query_indices]
        )
        is_better &= ids != self._own_ids[query_indices]
        self._hits.append((query_indices[is_better], ids[is_better], scores[is_better]))
        self._unranked += np.count_nonzero(is_better)
        if 2 * self._unranked >= self._k * len(self.floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of the top hits, and raise the thresholds."""
        query_indices, ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = ranges(1, np.bincount(query_indices))
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self.floors[query_indices[kth]], self._floor_ids[query_indices[kth]] = (
            scores[kth],
            ids[kth],
        )
        self._hits, self._unranked = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0
        return self._hits[0]


def scores_to_distances(
    scores: np.ndarray, norms: np.ndarray | float, sphere_radius: float
) -> np.ndarray:
    """Convert inner products with points on the sphere to Euclidean distances, given query norms."""
    return np.sqrt(np.maximum(norms**2 + sphere_radius**2 - 2 * scores, 0))


def compute_search_radii(
    thresholds: np.ndarray, norms: np.ndarray, sphere_radius: float
) -> np.ndarray:
    """Return the maximum distance at which a vector can meet each query's score threshold."""
    return scores_to_distances(thresholds, norms, sphere_radius) + _TOLERANCE * (
        norms + sphere_radius
    )


def build(
    ids: np.ndarray, vectors: np.ndarray, sphere_radius: float, page_size: int
) -> list[Page]:
    """Bulk-load a tree, root first, by clustering the vectors around sampled routing objects."""
    rng = np.random.default_rng(0)
    pages = []
    nodes = [(np.argsort(ids, kind="stable"), np.zeros(len(ids)))]
    while len(pages) < len(nodes):
        rows, parent_dists = nodes[len(pages)]
        node_vectors = vectors[rows]
        if len(rows) <= page_size:
            pages.append(
                Page(True, ids[rows], node_vectors, np.zeros(len(rows)), parent_dists)
            )
            continue
        fanout = min(_FANOUT, -(-len(rows) // page_size))
        pivots = rng.choice(len(rows), fanout, replace=False)
        dists = scores_to_distances(
            node_vectors @ node_vectors[pivots].T, sphere_radius, sphere_radius
        )
        labels = dists.argmin(axis=1)
        if np.bincount(labels).max() > 0.9 * len(rows):
            # Duplicates all map to one pivot. Split evenly by distance to keep the tree shallow.
            by_distance = np.argsort(
                dists[:, np.bincount(labels).argmax()], kind="stable"
            )
            labels[by_distance] = np.arange(len(rows)) * fanout // len(rows)
        used_labels = np.unique(labels)
        children = [
            (rows[labels == label], dists[labels == label, label])
            for label in used_labels
        ]
        radii = np.array([pivot_dists.max() for _, pivot_dists in children])
        refs = len(nodes) + np.arange(len(used_labels))
        pivots = pivots[used_labels]
        pages.append(
            Page(False, refs, node_vectors[pivots], radii, parent_dists[pivots])
        )
        nodes += children
    return pages


def search(
    pages: list[Page], queries: np.ndarray, sphere_radius: float, top_k: TopKNeighbours
) -> None:
    """Update ``top_k`` by best-first search, pruning the queries that a page cannot improve."""
    norms = np.linalg.norm(queries, axis=1)
    zeros = np.zeros(len(queries))
    heap = [(0.0, 0, np.arange(len(queries)), zeros, zeros)]
    while heap:
        _, page_id, query_indices, min_dists, parent_dists = heapq.heappop(heap)
        page = pages[page_id]
        radii = compute_search_radii(
            top_k.floors[query_indices], norms[query_indices], sphere_radius
        )
        # Apply the triangle inequality to stored distances to prune entries before scoring them.
        lower_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = (lower_bounds <= radii[:, None]) & (min_dists <= radii)[:, None]
        is_active = is_candidate.any(axis=1)
        entries = np.flatnonzero(is_candidate.any(axis=0))
        query_indices = query_indices[is_active]
        radii = radii[is_active]
        scores = queries[query_indices] @ page.vectors[entries].T
        if page.leaf:
            top_k.offer(query_indices, page.refs[entries], scores)
            continue
        for entry, entry_dists in zip(
            entries,
            scores_to_distances(scores, norms[query_indices, None], sphere_radius).T,
        ):
            min_dists = entry_dists - page.radii[entry]
            in_range = min_dists <= radii
            if in_range.any():
                child = (
                    page.refs[entry],
                    query_indices[in_range],
                    min_dists[in_range],
                    entry_dists[in_range],
                )
                heapq.heappush(heap, (min_dists[in_range].min(), *child))
