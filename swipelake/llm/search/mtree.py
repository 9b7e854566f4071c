"""An M-tree over integer vectors, with best-first maximum inner product search.

The inner product is not a metric. However, if every vector is augmented with one extra component that equalizes
the norms, the vector with the highest inner product is the query's Euclidean nearest neighbor (Bachrach et al.,
RecSys 2014). The tree is built on these lifted points (Ciaccia, Patella and Zezula, VLDB 1997).

Distances are used only for pruning, always with a tolerance for floating-point error. Results are ranked by
exact integer scores.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

PAGE_SIZE = 64

# A distance computed from squared norms can be off by about 1e-8 times those norms.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class Page:
    """A tree node. Each array has one row per entry.

    Attributes:
        targets: vector ids in a leaf, child page indices otherwise.
        vectors, lifts: the indexed vectors or routing objects, and their extra component.
        radii: covering radius of each entry's subtree; 0 in a leaf.
        parent_distances: distance from each entry to this page's routing object; 0 in the root.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
) -> list[Page]:
    """Bulk-load a balanced tree bottom-up. The root is the last page."""
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    squared_norms = _squared_norms(vectors)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    radii = np.zeros(len(ids))
    targets = ids
    pages: list[Page] = []
    is_leaf = True
    while len(targets) > page_size:
        points = np.column_stack([vectors, lifts])
        pivots, covering_radii = [], []
        for indices in _partition_points(points, np.arange(len(points)), page_size):
            pivot = indices[
                _euclidean_distances(
                    points[indices], points[indices].mean(axis=0)
                ).argmin()
            ]
            pivot_distances = _euclidean_distances(points[indices], points[pivot])
            pages.append(
                Page(
                    is_leaf,
                    targets[indices],
                    vectors[indices],
                    lifts[indices],
                    radii[indices],
                    pivot_distances,
                )
            )
            pivots.append(pivot)
            covering_radii.append((pivot_distances + radii[indices]).max())
        targets = np.arange(len(pages) - len(pivots), len(pages))
        vectors = vectors[pivots]
        lifts = lifts[pivots]
        radii = np.array(covering_radii)
        is_leaf = False
    return [
        *pages,
        Page(is_leaf, targets, vectors, lifts, radii, np.zeros(len(targets))),
    ]


class BestFirstSearch:
    """A batched best-first traversal in which a block of queries shares each page visit.

    Attributes:
        computed: number of query-to-entry distances computed.
    """

    def __init__(
        self,
        pages: list[Page],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        exclude_self: bool = True,
    ):
        root = pages[-1]
        self._query_ids = query_ids
        self._queries = queries
        self._skip_own = exclude_self
        # The squared distance from a query to a lifted vector is `_base` minus twice their inner product.
        self._base = (
            _squared_norms(queries)
            + _squared_norms(root.vectors)[0]
            + root.lifts[0] ** 2
        )
        self._tolerance = _TOLERANCE * np.sqrt(self._base)
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

        # Heap entries: (priority, page index, candidate queries, their distances to the pivot, their lower bounds).
        zeros = np.zeros(len(queries))
        self._waiting = [(0.0, len(pages) - 1, np.arange(len(queries)), zeros, zeros)]
        while self._waiting:
            _, page_index, query_indices, pivot_distances, lower_bounds = heapq.heappop(
                self._waiting
            )
            in_range = lower_bounds <= self._reach[query_indices]
            self._visit(
                pages[page_index], query_indices[in_range], pivot_distances[in_range]
            )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hit's query index within the block, vector id and score, by descending score per query."""
        has_score = self._scores != _NO_SCORE
        return has_score.nonzero()[0], self._ids[has_score], self._scores[has_score]

    def _visit(
        self, page: Page, query_indices: np.ndarray, pivot_distances: np.ndarray
    ) -> None:
        # Prune entries and queries with the triangle inequality, using only precomputed distances.
        is_candidate = (
            np.abs(pivot_distances[:, None] - page.parent_distances) - page.radii
            <= self._reach[query_indices, None]
        )
        query_indices = query_indices[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        inner_products = (
            self._queries[query_indices].astype(float)
            @ page.vectors[entries].astype(float).T
        )
        distances = np.sqrt(
            np.maximum(self._base[query_indices, None] - 2 * inner_products, 0)
        )
        self.computed += distances.size

        lower_bounds = distances - page.radii[entries]
        in_range = lower_bounds <= self._reach[query_indices, None]
        if page.is_leaf:
            rows, columns = in_range.nonzero()
            self._offer(
                query_indices[rows],
                page.targets[entries[columns]],
                page.vectors[entries[columns]],
            )
            return
        for column in np.flatnonzero(in_range.any(axis=0)):
            rows = in_range[:, column]
            query_state = (
                query_indices[rows],
                distances[rows, column],
                lower_bounds[rows, column],
            )
            heapq.heappush(
                self._waiting,
                (
                    lower_bounds[rows, column].min(),
                    page.targets[entries[column]],
                    *query_state,
                ),
            )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Compute exact scores for (query, vector) pairs and merge them into the running top k."""
        if self._skip_own:
            not_self = self._query_ids[query_indices] != ids
            query_indices = query_indices[not_self]
            ids = ids[not_self]
            vectors = vectors[not_self]
        scores = np.einsum("ij,ij->i", self._queries[query_indices], vectors)
        k = self._ids.shape[1]
        affected_queries = np.unique(query_indices)
        query_indices = np.concatenate([query_indices, affected_queries.repeat(k)])
        ids = np.append(ids, self._ids[affected_queries])
        scores = np.append(scores, self._scores[affected_queries])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
        kth_distance = np.sqrt(
            np.maximum(
                self._base[affected_queries] - 2.0 * self._scores[affected_queries, -1],
                0,
            )
        )
        self._reach[affected_queries] = kth_distance + self._tolerance[affected_queries]


def _partition_points(
    points: np.ndarray, indices: np.ndarray, page_size: int
) -> list[np.ndarray]:
    """Partition `indices` into full pages of nearby points by recursively bisecting between two distant pivots.

    The split is by rank, so it stays balanced even when many points are identical.
    """
    if len(indices) <= page_size:
        return [indices]
    subset = points[indices]
    left_distances = _euclidean_distances(
        subset, subset[_euclidean_distances(subset, subset[0]).argmax()]
    )
    right_distances = _euclidean_distances(subset, subset[left_distances.argmax()])
    split_index = page_size * max(len(indices) // page_size // 2, 1)
    halves = np.split(
        indices[np.argsort(left_distances - right_distances, kind="stable")],
        [split_index],
    )
    return [
        page for half in halves for page in _partition_points(points, half, page_size)
    ]


def _euclidean_distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - center))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float, copy=False)
    return np.einsum("ij,ij->i", vectors, vectors)
