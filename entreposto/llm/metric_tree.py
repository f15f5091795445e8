"""M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search on integer vectors.

The inner product is not a metric, so an extra coordinate gives all vectors the same norm ``M``.
Then ``distance² = |query|² + M² - 2 * product``: the nearest vectors have the largest products.
"""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128
NO_SCORE = -np.iinfo(np.int64).max

# Scores are exact but distances are rounded, so relax bounds by this fraction of the vector norm.
_TOLERANCE = 1e-6


class _Page(NamedTuple):
    """A tree node storing each entry's vector index, distance to the page's routing vector,
    covering radius and child page. Leaves have zero radii and no child pages."""

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    below: list[_Page]


class KnnResult(NamedTuple):
    """Top ``rows`` and ``scores`` per query, padded with ``NO_SCORE``.

    ``products_computed`` is the total number of inner products evaluated.
    """

    rows: np.ndarray
    scores: np.ndarray
    products_computed: int


class MetricTree:
    """An M-tree bulk-loaded from the rows of ``vectors``, which must not be empty."""

    def __init__(self, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES) -> None:
        self._page_entries = page_entries
        self._chance = np.random.default_rng(0)
        squared_norms = _squared_norms(vectors)
        self._square = squared_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self._root = self._load(np.arange(len(vectors)), None)

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> KnnResult:
        """Return each query's top ``k`` inner products, skipping its row in ``excluded_rows``.

        Ties are broken by smallest row index. Pages are visited in order of their lower bounds.
        Queries queued for the same page are batched into a single matrix multiplication.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        rows = np.zeros_like(scores)
        sq_norm_sums = _squared_norms(queries) + self._square
        tolerance = _TOLERANCE * np.sqrt(sq_norm_sums)
        search_radii = np.full(len(queries), np.inf)
        # float64 multiplication is faster, and is exact as long as no sum can exceed 2**53.
        queries = queries.astype(
            np.float64 if sq_norm_sums.max(initial=0) < 2**53 else np.int64
        )
        zeros = np.zeros(len(queries))
        tiebreaker = count(1)
        products_computed = 0
        heap = [(0.0, 0, self._root, np.arange(len(queries)), zeros, zeros)]
        while heap:
            _, _, page, query_ids, pivot_distances, bounds = heapq.heappop(heap)
            # Lower bounds from the triangle inequality, using only stored distances.
            entry_bounds = (
                np.abs(pivot_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = (
                np.maximum(entry_bounds, bounds[:, None])
                <= search_radii[query_ids, None]
            )
            query_ids = query_ids[is_candidate.any(axis=1)]
            slots = np.flatnonzero(is_candidate.any(axis=0))
            entries = page.entries[slots]
            products = (
                queries[query_ids] @ self._points[entries, :-1].astype(queries.dtype).T
            )
            products_computed += products.size
            if page.below and products.size:
                distances = _distances(sq_norm_sums[query_ids, None], products)
                nearest = distances.argmin(axis=1)
                for column, slot in enumerate(slots):
                    bounds = distances[:, column] - page.radii[slot]
                    in_range = bounds <= search_radii[query_ids]
                    for mask in (
                        in_range & (nearest == column),
                        in_range & (nearest != column),
                    ):
                        if mask.any():
                            query_state = (
                                query_ids[mask],
                                distances[mask, column],
                                bounds[mask],
                            )
                            ranked_page = (
                                bounds[mask].mean(),
                                next(tiebreaker),
                                page.below[slot],
                            )
                            heapq.heappush(heap, (*ranked_page, *query_state))
            elif products.size:
                leaf_scores = products.astype(np.int64)
                leaf_scores[entries == excluded_rows[query_ids, None]] = NO_SCORE
                can_improve = leaf_scores.max(axis=1) >= scores[query_ids, -1]
                query_ids = query_ids[can_improve]
                leaf_scores = leaf_scores[can_improve]
                scores[query_ids], rows[query_ids] = _merge_top_k(
                    scores[query_ids], rows[query_ids], leaf_scores, entries
                )
                filled = query_ids[scores[query_ids, -1] != NO_SCORE]
                search_radii[filled] = (
                    _distances(sq_norm_sums[filled], scores[filled, -1])
                    + tolerance[filled]
                )
        return KnnResult(rows, scores, products_computed)

    def _load(self, members: np.ndarray, pivot: int | None) -> _Page:
        entries, radii, children = members, np.zeros(len(members)), []
        if len(members) > self._page_entries:
            clusters = self._cluster(members)
            entries = np.array([self._most_central(cluster) for cluster in clusters])
            radii = np.array(
                [self._from(*pair).max() for pair in zip(entries, clusters)]
            )
            children = [
                self._load(cluster, entry) for entry, cluster in zip(entries, clusters)
            ]
        parent_distances = (
            np.zeros(len(entries)) if pivot is None else self._from(pivot, entries)
        )
        return _Page(entries, parent_distances, radii, children)

    def _cluster(self, members: np.ndarray) -> list[np.ndarray]:
        """Cluster members by nearest random pivot, splitting evenly if only one cluster results."""
        fanout = min(
            self._page_entries, 2 * math.ceil(len(members) / self._page_entries)
        )
        pivots = self._chance.choice(members, min(fanout, len(members)), replace=False)
        nearest = (self._points[members] @ self._points[pivots].T).argmax(axis=1)
        clusters = [members[nearest == pivot] for pivot in np.unique(nearest)]
        return clusters if len(clusters) > 1 else np.array_split(members, len(pivots))

    def _most_central(self, members: np.ndarray) -> int:
        points = self._points[members]
        return members[(points @ points.mean(axis=0)).argmax()]

    def _from(self, origin: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(self._points[members] - self._points[origin]))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(sq_norm_sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * products, 0))


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    all_scores = np.hstack([scores, new_scores])
    all_rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    top_k = np.lexsort((all_rows, -all_scores))[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, top_k, 1), np.take_along_axis(
        all_rows, top_k, 1
    )
