"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own k centroids, giving k^2 cells. The squared distance
to a cell is the sum of the squared distances to its two centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_K_MEANS_ITERATIONS = 12


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm.

    The omitted term is constant per point, so it does not affect the ranking of centroids.
    """
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so duplicates can't dominate the centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, centroids: int) -> "Codebooks":
        return cls(
            *(_k_means(half, centroids) for half in np.array_split(vectors, 2, axis=1))
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def _distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        halves = np.array_split(vectors, 2, axis=-1)
        return map(_squared_distances, halves, (self.first, self.second))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each vector."""
        first, second = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return first * len(self.second) + second

    def costs(self, query: np.ndarray) -> np.ndarray:
        """Return the summed distance for every cell, which `traverse` uses as its sort key."""
        return np.add.outer(*self._distances(query)).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell IDs from nearest to farthest, using a min-heap.

        With both centroid lists sorted by distance, each cell ranks after the previous one in its
        row, and a row's first cell ranks after that of the previous row. The heap therefore needs
        at most one entry per row.
        """
        first, second = self._distances(query)
        rows, cols = (
            np.argsort(half, kind="stable").tolist() for half in (first, second)
        )
        row_costs = first[rows].tolist()
        col_costs = second[cols].tolist()
        heap = [(row_costs[0] + col_costs[0], 0, 0)]
        while heap:
            _, row, col = heapq.heappop(heap)
            yield rows[row] * len(cols) + cols[col]
            if col + 1 < len(cols):
                heapq.heappush(
                    heap, (row_costs[row] + col_costs[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_costs[row + 1] + col_costs[0], row + 1, 0))
