"""A k-d tree with vectorized batch queries, and an exact nearest-center search built on it."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farreach.kernels.geometry import distance_matrix, distances

LEAF_SIZE = 8

_NO_CENTER = np.iinfo(np.int64).max
_BRUTE_FORCE_MAX_CENTERS = 128
_BRUTE_FORCE_BATCH_PAIRS = 131_072
_SEARCH_BATCH_SIZE = 16_384


class LeafMatches(NamedTuple):
    """Range search results: each of the ``queries`` matches ``span`` leaves, starting at its entry in ``leaves``.

    If ``enclosed`` is set, every point in those leaves is within the search radius of the entire query box.
    """

    queries: np.ndarray
    leaves: np.ndarray
    span: int = 1
    enclosed: bool = False


class KdTree:
    """A balanced k-d tree whose nodes are numbered from 1, as in a binary heap.

    Attributes:
        boxes: the bounding box (minimum and maximum coordinates) of each node.
        rows: the row indices of ``features`` in each leaf. A few rows are duplicated to pad all leaves to equal size.
        is_filler: mask of the padding entries in ``rows``.
    """

    def __init__(self, features: np.ndarray, leaf_size: int):
        self.features = features
        self.depth = max(0, (len(features) // leaf_size).bit_length() - 1)
        self.n_leaves = n_leaves = 1 << self.depth
        self.axis = np.zeros(n_leaves, dtype=np.int64)
        self.split = np.zeros(n_leaves)
        self.boxes = np.zeros((2, 2 * n_leaves, features.shape[1]))

        slots = np.arange(-(-len(features) // n_leaves) * n_leaves)
        padded_coords = features.T.take(slots, axis=1, mode="wrap")
        for level in range(self.depth + 1):
            nodes = np.arange(1 << level, 2 << level)
            slots = slots.reshape(len(nodes), -1)
            node_coords = padded_coords.take(slots, axis=1)
            self.boxes[:, nodes] = node_coords.min(axis=2).T, node_coords.max(axis=2).T
            if level < self.depth:
                self.axis[nodes] = split_axis = (
                    self.boxes[1, nodes] - self.boxes[0, nodes]
                ).argmax(axis=1)
                median_index = slots.shape[1] // 2
                partition_order = node_coords[
                    split_axis, np.arange(len(nodes))
                ].argpartition(median_index, axis=1)
                slots = np.take_along_axis(slots, partition_order, axis=1)
                self.split[nodes] = padded_coords[split_axis, slots[:, median_index]]
        self.rows = slots % len(features)
        self.is_filler = slots >= len(features)

    @property
    def leaf_boxes(self) -> np.ndarray:
        return self.boxes[:, self.n_leaves :]

    def home_leaf(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axis[node]] >= self.split[node])
        return node - self.n_leaves

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point row, leaf) pairs where the leaf's region is within the point's search radius."""
        regions = np.empty_like(self.boxes)
        regions[0], regions[1] = -np.inf, np.inf
        for level in range(self.depth):
            nodes = np.arange(1 << level, 2 << level)
            regions[:, 2 * nodes] = regions[:, 2 * nodes + 1] = regions[:, nodes]
            regions[1, 2 * nodes, self.axis[nodes]] = regions[
                0, 2 * nodes + 1, self.axis[nodes]
            ] = self.split[nodes]
        rows, leaves, _, _ = zip(*self.descend(points, points, radii, regions))
        return np.concatenate(rows), np.concatenate(leaves)

    def descend(
        self,
        query_min: np.ndarray,
        query_max: np.ndarray,
        radii: np.ndarray,
        boxes: np.ndarray,
        stop_if_enclosed: bool = False,
    ) -> Iterator[LeafMatches]:
        """Yield batches of leaves within each query box's radius. The caller may shrink ``radii`` while iterating."""
        stack = [
            (0, np.arange(len(query_min)), np.ones(len(query_min), dtype=np.int64))
        ]
        while stack:
            level, queries, nodes = stack.pop()
            if len(queries) > _SEARCH_BATCH_SIZE:
                half = len(queries) // 2
                stack += [
                    (level, queries[half:], nodes[half:]),
                    (level, queries[:half], nodes[:half]),
                ]
                continue
            gap_below = boxes[0].take(nodes, axis=0) - query_max.take(queries, axis=0)
            gap_above = query_min.take(queries, axis=0) - boxes[1].take(nodes, axis=0)
            origin = np.zeros(query_min.shape[1])
            span = 1 << (self.depth - level)
            in_range = (
                distances(np.maximum(np.maximum(gap_below, gap_above), 0.0), origin)
                <= radii[queries]
            )
            if (
                stop_if_enclosed
                and (
                    is_enclosed := distances(np.minimum(gap_below, gap_above), origin)
                    <= radii[queries]
                ).any()
            ):
                yield LeafMatches(
                    queries[is_enclosed],
                    nodes[is_enclosed] * span - self.n_leaves,
                    span,
                    enclosed=True,
                )
                in_range &= ~is_enclosed
            if level == self.depth:
                yield LeafMatches(queries[in_range], nodes[in_range] - self.n_leaves)
            else:
                stack.append(
                    (
                        level + 1,
                        queries[in_range].repeat(2),
                        (2 * nodes[in_range, None] + (0, 1)).ravel(),
                    )
                )


class CenterTree(KdTree):
    """A k-d tree over centers. Rows are sorted by ``ids``, so breaking ties by lowest row selects the lowest id."""

    def __init__(
        self, ids: np.ndarray, features: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        retained_rows = _deduplicate_centers(ids, features)
        super().__init__(features[retained_rows], leaf_size)
        self.ids, self._leaf_features = ids[retained_rows], self.features[self.rows]

    def nearest(
        self, points: np.ndarray, excluded: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest center id, other than its ``excluded`` one, and the distance (NaN if none)."""
        if _should_use_brute_force(self.features) and excluded is None:
            return _scan(points, self.ids, self.features)
        points = np.ascontiguousarray(points)
        home_leaves = self.home_leaf(points)
        nearest_rows, min_distances = self._search_leaves(
            points, np.arange(len(points)), home_leaves, excluded
        )
        for rows, leaves, _, _ in self.descend(
            points, points, min_distances, self.boxes
        ):
            is_other_leaf = leaves != home_leaves[rows]
            rows = rows[is_other_leaf]
            candidate_rows, candidate_distances = self._search_leaves(
                points, rows, leaves[is_other_leaf], excluded
            )
            nearest_rows[rows[candidate_distances < min_distances[rows]]] = _NO_CENTER
            np.minimum.at(min_distances, rows, candidate_distances)
            is_nearest = candidate_distances == min_distances[rows]
            np.minimum.at(nearest_rows, rows[is_nearest], candidate_rows[is_nearest])
        return self.ids.take(nearest_rows, mode="clip"), np.where(
            nearest_rows == _NO_CENTER, np.nan, min_distances
        )

    def _search_leaves(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        excluded: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        center_rows = self.rows[leaves]
        center_distances = distances(points[rows, None], self._leaf_features[leaves])
        if excluded is not None:
            is_excluded = self.ids[center_rows] == excluded[rows, None]
            center_distances[is_excluded], center_rows[is_excluded] = np.inf, _NO_CENTER
        min_distances = center_distances.min(axis=1)
        return (
            np.where(
                center_distances == min_distances[:, None], center_rows, _NO_CENTER
            ).min(axis=1),
            min_distances,
        )


def find_nearest_centers(
    points: np.ndarray,
    ids: np.ndarray,
    centers: np.ndarray,
    excluded: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a one-off ``CenterTree.nearest`` search, skipping tree construction when there are few centers."""
    if _should_use_brute_force(centers) and excluded is None:
        id_order = np.argsort(ids)
        return _scan(points, ids[id_order], centers[id_order])
    return CenterTree(ids, centers).nearest(points, excluded)


def _should_use_brute_force(centers: np.ndarray) -> bool:
    """Return whether there are too few centers for effective tree pruning, or too few to split every axis."""
    return len(centers) <= max(_BRUTE_FORCE_MAX_CENTERS, 2 ** centers.shape[1])


def _scan(
    points: np.ndarray, ids: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nearest_rows = np.empty(len(points), dtype=np.int64)
    min_distances = np.empty(len(points))
    batch_size = max(32, _BRUTE_FORCE_BATCH_PAIRS // len(centers))
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        matrix = distance_matrix(centers, points[batch])
        nearest_rows[batch], min_distances[batch] = matrix.argmin(axis=0), matrix.min(
            axis=0
        )
    return ids[nearest_rows], min_distances


def _deduplicate_centers(ids: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the rows of the two lowest ids per position, sorted by id. The second is used if the first is excluded."""
    order = np.lexsort((ids, *features.T))
    keep_mask = np.ones(len(order), dtype=bool)
    keep_mask[2:] = (features[order[2:]] != features[order[:-2]]).any(axis=1)
    retained_rows = order[keep_mask]
    return retained_rows[np.argsort(ids[retained_rows])]
