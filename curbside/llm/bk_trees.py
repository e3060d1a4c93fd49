"""BK-trees over 64-bit fingerprints, stored in flat arrays for vectorized construction and search of many trees.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance ``d`` from
a node only needs to follow the edges from ``d - radius`` to ``d + radius`` (Burkhard and Keller, 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from curbside.llm.texts import segment_positions

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 512


def build_trees(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one BK-tree per contiguous group of values, level by level. The result matches sequential insertion.

    Returns:
        Each value's parent index within its group, and its Hamming distance to that parent. The first value in a
        group is the root and has -1 for both.
    """
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parents = np.full(len(values), -1, np.int32)
    edges = np.full(len(values), -1, np.int8)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    current_nodes = roots[pending]
    while len(pending):
        distances = np.bitwise_count(values[pending] ^ values[current_nodes])
        _, first_idx, edge_idx = np.unique(
            current_nodes * _NUM_DISTANCES + distances,
            return_index=True,
            return_inverse=True,
        )
        children = pending[first_idx]
        parents[children], edges[children] = (
            current_nodes[first_idx] - roots[children],
            distances[first_idx],
        )
        pending = np.delete(pending, first_idx)
        current_nodes = np.delete(children[edge_idx], first_idx)
    return parents, edges


@dataclass(frozen=True)
class BKForest:
    """BK-trees concatenated into flat arrays, in the format returned by :func:`build_trees`."""

    values: np.ndarray
    sizes: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    def search(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find all nodes within Hamming distance ``radius`` of each probe in its corresponding tree.

        Yields:
            Indices into ``probes`` and the matching indices into ``values``, for one bounded batch of probes at a time.
        """
        roots = np.cumsum(self.sizes) - self.sizes
        children = np.flatnonzero(self.parents >= 0)
        keys = (
            (np.repeat(roots, self.sizes) + self.parents) * _NUM_DISTANCES + self.edges
        )[children]
        order = np.argsort(keys)
        children, keys = children[order], keys[order]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node_idx, matches = roots[tree_ids[probe_idx]], []
            while len(probe_idx):
                distances = np.bitwise_count(
                    probes[probe_idx] ^ self.values[node_idx]
                ).astype(np.int64)
                matches.append(np.stack([probe_idx, node_idx])[:, distances <= radius])
                low = np.searchsorted(
                    keys, node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                )
                high = np.searchsorted(
                    keys,
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES),
                )
                edge_counts = high - low
                probe_idx = np.repeat(probe_idx, edge_counts)
                node_idx = children[
                    np.repeat(low, edge_counts) + segment_positions(edge_counts)
                ]
            yield tuple(np.concatenate(matches, axis=1))
