"""Python kernels that run on executors, each on a bounded amount of data."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_of_each(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch on a non-null column, keeping the first row per value."""
    for batch in batches:
        codes = batch.column(column).dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int = 3
) -> np.ndarray:
    """Return up to ``k`` centres for weighted points: the best of ``restarts`` k-means++ runs with a fixed seed."""
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order]
    rng = np.random.default_rng(0)
    runs = [
        _run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, k, rng))
        for _ in range(restarts)
    ]
    return min(
        runs,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indices]
        ).min(axis=1)
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int = 200
) -> np.ndarray:
    for _ in range(max_iter):
        assignments = _squared_distances(points, centres).argmin(axis=1)
        cluster_weights = np.bincount(assignments, weights)
        sums = np.column_stack(
            [np.bincount(assignments, weights * axis) for axis in points.T]
        )
        means = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (axis[:, None] - centre_axis) ** 2
        for axis, centre_axis in zip(points.T, centres.T, strict=True)
    )
