"""Fixed-radius weight sums and connected components for the points of one spatial partition.

Entire subtrees of a k-d tree lie inside or outside a ball, so only leaves on its boundary are compared point by point.
"""

from collections.abc import Iterator

import numpy as np

from farreach.kernels.geometry import (
    distance_matrix,
    distances,
    union_components,
    aggregate_by_group,
)
from farreach.kernels.kdtree import LEAF_SIZE, KdTree, LeafMatches

_LEAF_PAIRS_PER_BATCH = 192

# Up to this many pairs, comparing them all is faster than building a tree.
_BRUTE_FORCE_MAX_PAIRS = 100_000


def sum_weights_within_radius(
    candidates: np.ndarray, points: np.ndarray, weight: np.ndarray, radius: float
) -> np.ndarray:
    """Return the total weight of the points within ``radius`` of each candidate."""
    if len(candidates) * len(points) <= _BRUTE_FORCE_MAX_PAIRS:
        return np.einsum(
            "ij,j->i", distance_matrix(candidates, points) <= radius, weight
        )
    sums = np.zeros(len(candidates), dtype=np.int64)
    in_range = (
        distances(candidates, candidates.clip(points.min(axis=0), points.max(axis=0)))
        <= radius
    )
    if in_range.any():
        sums[in_range] = _sum_weights_with_tree(
            candidates[in_range], points, weight, radius
        )
    return sums


def label_connected_components(points: np.ndarray, radius: float) -> np.ndarray:
    """Return a component label below ``len(points)`` for each point, linking points at most ``radius`` apart."""
    if len(points) ** 2 <= _BRUTE_FORCE_MAX_PAIRS:
        rows = np.arange(len(points))
        in_range = distance_matrix(points, points) <= radius
        root = union_components(rows, rows, in_range.argmax(axis=1))
        return union_components(root, *np.nonzero(in_range & (root[:, None] < root)))
    tree, point_rows = _build_distinct_point_tree(points)
    leaves = np.arange(tree.n_leaves)
    first_rows = tree.rows[:, 0]
    root = _union_leaf_pairs(
        np.arange(len(tree.features)), tree, leaves, leaves, radius
    )
    for left_leaves, right_leaves, span, enclosed in _find_leaves_within_radius(
        tree, tree, radius
    ):
        # In dense regions a single edge merges two leaves, so their remaining points need no comparison.
        is_linked = (
            distances(
                tree.features[first_rows[left_leaves]],
                tree.features[first_rows[right_leaves]],
            )
            <= radius
        )
        root = union_components(
            root,
            first_rows[left_leaves[is_linked]],
            first_rows[right_leaves[is_linked]],
        )
        if enclosed:
            subtree_rows = tree.rows.reshape(tree.n_leaves // span, -1)[
                np.unique(right_leaves // span)
            ]
            root = union_components(
                root,
                subtree_rows[:, 0].repeat(subtree_rows.shape[1]),
                subtree_rows.ravel(),
            )
        else:
            root = _union_leaf_pairs(
                root,
                tree,
                left_leaves[left_leaves < right_leaves],
                right_leaves[left_leaves < right_leaves],
                radius,
            )
    return root[point_rows]


def _sum_weights_with_tree(
    candidates: np.ndarray, points: np.ndarray, weight: np.ndarray, radius: float
) -> np.ndarray:
    (query_tree, query_rows), (tree, point_rows) = _build_distinct_point_tree(
        candidates
    ), _build_distinct_point_tree(points)
    weight = np.where(
        tree.is_filler,
        0,
        aggregate_by_group(point_rows, weight, len(tree.features))[tree.rows],
    )
    prefix_sums = np.concatenate([[0], weight.sum(axis=1).cumsum()])
    enclosed_sums = np.zeros(query_tree.n_leaves, dtype=np.int64)
    boundary_sums = np.zeros(query_tree.rows.size, dtype=np.int64)
    slots = np.arange(query_tree.rows.size).reshape(query_tree.rows.shape)
    for batch in _find_leaves_within_radius(query_tree, tree, radius):
        if batch.enclosed:
            np.add.at(
                enclosed_sums,
                batch.queries,
                prefix_sums[batch.leaves + batch.span] - prefix_sums[batch.leaves],
            )
            continue
        for query_leaves, point_leaves, in_range in _compare_leaf_pairs(
            query_tree, batch.queries, tree, batch.leaves, radius
        ):
            np.add.at(
                boundary_sums,
                slots[query_leaves].T.ravel(),
                np.einsum(
                    "ijp,jp->ip", in_range, weight[point_leaves].T.copy()
                ).ravel(),
            )
    sums = np.empty(len(query_tree.features), dtype=np.int64)
    sums[query_tree.rows] = enclosed_sums[:, None] + boundary_sums[slots]
    return sums[query_rows]


def _build_distinct_point_tree(points: np.ndarray) -> tuple[KdTree, np.ndarray]:
    """Build a k-d tree over the deduplicated points, and return it with each input point's row in the tree."""
    order = np.lexsort(points.T)
    is_first_occurrence = np.concatenate(
        [[True], (points[order[1:]] != points[order[:-1]]).any(axis=1)]
    )
    rows = np.empty_like(order)
    rows[order] = is_first_occurrence.cumsum() - 1
    return (
        KdTree(np.asfortranarray(points[order[is_first_occurrence]]), LEAF_SIZE),
        rows,
    )


def _find_leaves_within_radius(
    query_tree: KdTree, tree: KdTree, radius: float
) -> Iterator[LeafMatches]:
    return tree.descend(
        *query_tree.leaf_boxes,
        np.full(query_tree.n_leaves, radius),
        tree.boxes,
        stop_if_enclosed=True,
    )


def _compare_leaf_pairs(
    left_tree: KdTree,
    left_leaves: np.ndarray,
    right_tree: KdTree,
    right_leaves: np.ndarray,
    radius: float,
) -> Iterator[tuple]:
    """Yield batches of leaf pairs with a within-radius mask, indexed by left point, right point and pair."""
    for start in range(0, len(left_leaves), _LEAF_PAIRS_PER_BATCH):
        batch = slice(start, start + _LEAF_PAIRS_PER_BATCH)
        left_points = left_tree.features.T.take(
            left_tree.rows[left_leaves[batch]].T, axis=1
        ).transpose(1, 2, 0)
        right_points = right_tree.features.T.take(
            right_tree.rows[right_leaves[batch]].T, axis=1
        ).transpose(1, 2, 0)
        yield left_leaves[batch], right_leaves[batch], distances(
            left_points[:, None], right_points
        ) <= radius


def _union_leaf_pairs(
    root: np.ndarray,
    tree: KdTree,
    left_leaves: np.ndarray,
    right_leaves: np.ndarray,
    radius: float,
) -> np.ndarray:
    pair_roots = root[np.hstack([tree.rows[left_leaves], tree.rows[right_leaves]])]
    is_unmerged = (pair_roots != pair_roots[:, :1]).any(axis=1)
    edges = [np.empty((2, 0), dtype=np.int64)]
    for left_batch, right_batch, in_range in _compare_leaf_pairs(
        tree, left_leaves[is_unmerged], tree, right_leaves[is_unmerged], radius
    ):
        left_roots = root[tree.rows[left_batch].T]
        right_roots = root[tree.rows[right_batch].T]
        i, j, pair = np.nonzero(in_range & (left_roots[:, None] != right_roots))
        edges.append(np.array([left_roots[i, pair], right_roots[j, pair]]))
    return union_components(root, *np.hstack(edges))
