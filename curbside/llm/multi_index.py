"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

A vector is split into two subvectors, each quantised with its own codebook, and the pair of centroids is its cell. Two
codebooks of ``k`` centroids give ``k * k`` cells, and a query's distance to a cell is the sum over both subvectors.

Similarity is the inner product, under which high-norm vectors match many queries. Subvectors are therefore clustered
together with the full vector's norm, and the distance to a centroid is the negative of the estimated inner product
with the cluster's best-matching members.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15

# Assume a cluster's best-matching members lie this many standard deviations from its centroid, towards the query.
_REACH = 2.0


@dataclass(frozen=True)
class Codebook:
    """Clusters for one subspace: ``centroids`` (mean norm last) and ``spreads`` (standard deviation per dimension)."""

    centroids: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, subvectors: np.ndarray, num_centroids: int) -> Codebook:
        """Run k-means, initialising the centroids from the first distinct rows of an already shuffled sample."""
        centroids = subvectors[
            np.sort(np.unique(subvectors, axis=0, return_index=True)[1])[:num_centroids]
        ]
        for _ in range(_KMEANS_ITERATIONS):
            _, labels, counts = np.unique(
                _nearest_centroids(subvectors, centroids),
                return_inverse=True,
                return_counts=True,
            )
            centroids = np.column_stack(
                [np.bincount(labels, column) / counts for column in subvectors.T]
            )
        squared_errors = ((subvectors - centroids[labels])[:, :-1] ** 2).mean(axis=1)
        return cls(centroids, np.sqrt(np.bincount(labels, squared_errors) / counts))

    def distances(self, query_subvector: np.ndarray) -> np.ndarray:
        """Return the distance from a query subvector to each centroid."""
        return -(
            self.centroids[:, :-1] @ query_subvector
            + _REACH * np.linalg.norm(query_subvector) * self.spreads
        )


@dataclass(frozen=True)
class Codebooks:
    """The codebooks for the first and second subvectors."""

    first: Codebook
    second: Codebook

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        """Fit a codebook of at most ``num_centroids`` centroids for each subspace."""
        return cls(
            *(
                Codebook.fit(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.first.centroids) * len(self.second.centroids)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = _split_subvectors(vectors)
        rows = _nearest_centroids(left, self.first.centroids)
        columns = _nearest_centroids(right, self.second.centroids)
        return rows * len(self.second.centroids) + columns

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, scoring cells lazily.

        With both codebooks sorted by distance, a pair becomes a candidate only after its predecessor is yielded, so the
        frontier is a heap of at most one pair per centroid in the first codebook.
        """
        (rows, row_distances), (columns, column_distances) = map(
            _sort_distances, self._distances(query)
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def depths(self, query: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of cells :meth:`traverse` must yield to reach each of ``cell_ids``."""
        distances = np.add.outer(*self._distances(query)).ravel()
        return np.searchsorted(np.sort(distances), distances[cell_ids], side="right")

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.array_split(query, 2)
        return self.first.distances(left), self.second.distances(right)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return [
        np.column_stack([subvectors, norms])
        for subvectors in np.array_split(vectors, 2, axis=1)
    ]


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
