"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LLOYD_STEPS = 8
_MAX_DEPTH = 32


@dataclass(frozen=True)
class _Branching:
    """An internal node with one centroid per child. A child is an internal node or a leaf ID."""

    centres: np.ndarray
    children: tuple["_Branching | int", ...]


@dataclass(frozen=True)
class KMeansTree:
    """Partitions a vector space into ``leaf_count`` leaves, with consecutive IDs per subtree."""

    root: _Branching | int
    leaf_count: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Cluster the distinct sample vectors, recursively splitting clusters over ``leaf_size``."""
        rng, leaf_ids = np.random.default_rng(0), count()

        def build_node(points: np.ndarray, depth: int) -> _Branching | int:
            if len(points) <= leaf_size or depth == _MAX_DEPTH:
                return next(leaf_ids)
            num_clusters = min(branching, len(points) // leaf_size + 1, len(points))
            centroids = rng.choice(points, num_clusters, replace=False)
            for _ in range(_LLOYD_STEPS):
                labels = _nearest_centroid(points, centroids)
                clusters = [points[labels == cluster] for cluster in np.unique(labels)]
                centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
            return _Branching(
                centroids, tuple(build_node(cluster, depth + 1) for cluster in clusters)
            )

        return cls(build_node(np.unique(sample, axis=0), 0), next(leaf_ids))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID by greedily descending to the nearest centroid."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _nearest_centroid(points[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs: the query's leaf first, then by nearest unexplored branch."""
        tie_breaker = count()
        heap = [(0.0, next(tie_breaker), self.root)]
        while heap:
            _, _, node = heapq.heappop(heap)
            while not isinstance(node, int):
                sq_distances = np.square(node.centres - query).sum(axis=1).tolist()
                (_, _, node), *siblings = sorted(
                    zip(sq_distances, tie_breaker, node.children)
                )
                for branch in siblings:
                    heapq.heappush(heap, branch)
            yield node


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
