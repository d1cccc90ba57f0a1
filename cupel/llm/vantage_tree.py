"""Vantage-point trees (Yianilos, SODA 1993) over 64-bit fingerprints under Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FINGERPRINT_BITS = 64
_NUM_CANDIDATES = 8
# A split is not worth making if its larger child holds more than this fraction of the points.
_MAX_SPLIT_RATIO = 0.85
_LEAF_SIZE = 128
_COMPARISON_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class _Split:
    """An internal node whose children are splits or leaf ids.

    Points within ``radius`` of the vantage point belong to the ``inside`` child.
    """

    vantage: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


@dataclass(frozen=True)
class VantageTree:
    """Partitions fingerprints into numbered leaves.

    Points up to ``overlap`` bits inside a boundary are assigned to both children. By the triangle
    inequality, two points at most ``overlap`` apart then share at least one leaf.
    """

    root: _Split | int
    overlap: int

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int, overlap: int = 0) -> "VantageTree":
        """Split distinct points until each leaf has at most ``leaf_size`` or cannot be split."""
        rng = np.random.default_rng(0)
        leaf_ids = iter(range(2**31))

        def build_subtree(node_points: np.ndarray) -> _Split | int:
            if len(node_points) <= leaf_size:
                return next(leaf_ids)
            # Points in a tight cluster are equidistant, so only an external point can split them.
            random_points = rng.integers(
                2**_FINGERPRINT_BITS, size=_NUM_CANDIDATES, dtype=np.uint64
            )
            candidates = np.concatenate(
                [rng.choice(node_points, _NUM_CANDIDATES), random_points]
            )
            larger_child_size, radius, vantage = min(
                (*_best_radius(hamming_distances(node_points, point), overlap), point)
                for point in candidates
            )
            if larger_child_size > _MAX_SPLIT_RATIO * len(node_points):
                return next(leaf_ids)
            distances = hamming_distances(node_points, vantage)
            inside = node_points[distances <= radius]
            outside = node_points[distances > radius - overlap]
            return _Split(
                vantage, radius, build_subtree(inside), build_subtree(outside)
            )

        return cls(build_subtree(np.sort(points)), overlap)

    def leaves_near(
        self, points: np.ndarray, max_distance: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the indices of the points that may have a neighbour in it.

        A neighbour is a point at most ``max_distance`` away.
        """
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
            else:
                distances = hamming_distances(points[indices], node.vantage)
                stack.append(
                    (
                        node.outside,
                        indices[distances > node.radius - self.overlap - max_distance],
                    )
                )
                stack.append(
                    (node.inside, indices[distances <= node.radius + max_distance])
                )


def hamming_distances(points: np.ndarray, others: np.ndarray | np.uint64) -> np.ndarray:
    """Count the bits that differ between ``points`` and ``others``, element-wise."""
    return np.bitwise_count(points ^ others).view(np.int8)


def close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (lower first) of all points within ``max_distance``, in bounded batches."""
    tree = VantageTree.fit(points, _LEAF_SIZE)
    indices_by_leaf = dict(tree.leaves_near(points))
    for leaf_id, query_indices in tree.leaves_near(points, max_distance):
        member_indices = indices_by_leaf[leaf_id]
        batch_size = _COMPARISON_BATCH_SIZE // len(member_indices) + 1
        for low in range(0, len(query_indices), batch_size):
            batch = query_indices[low : low + batch_size]
            matches = np.flatnonzero(
                hamming_distances(points[batch, None], points[member_indices])
                <= max_distance
            )
            first = batch[matches // len(member_indices)]
            second = member_indices[matches % len(member_indices)]
            if (is_ordered := first < second).any():
                yield first[is_ordered], second[is_ordered]


def _best_radius(distances: np.ndarray, overlap: int) -> tuple[int, int]:
    """Return the minimum size of the larger child and the radius that achieves it."""
    inside_counts = np.cumsum(np.bincount(distances, minlength=_FINGERPRINT_BITS + 1))
    outside_counts = (
        len(distances)
        - np.concatenate([np.zeros(overlap, int), inside_counts])[: len(inside_counts)]
    )
    larger_child_sizes = np.maximum(inside_counts, outside_counts)
    return int(larger_child_sizes.min()), int(larger_child_sizes.argmin())
