"""Distances, planar convex hulls and connected components for arrays that fit in a single task."""

import numpy as np

_CACHE_BLOCK_VALUES = 32_768


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances along the last axis, broadcasting the others. Sums in the same order as Spark."""
    total = np.square(left[..., 0] - right[..., 0])
    for axis in range(1, left.shape[-1]):
        diff = left[..., axis] - right[..., axis]
        total += np.square(diff, out=diff)
    return np.sqrt(total, out=total)


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise distances between left and right points, computed in blocks that fit in the CPU cache."""
    if len(left) * len(right) <= _CACHE_BLOCK_VALUES:
        return distances(left[:, None], right)
    matrix = np.empty((len(left), len(right)))
    right = np.asfortranarray(right)
    block_size = max(1, _CACHE_BLOCK_VALUES // len(right))
    for start in range(0, len(left), block_size):
        matrix[start : start + block_size] = distances(
            left[start : start + block_size, None], right
        )
    return matrix


def least_positive(matrix: np.ndarray) -> float:
    """Return the smallest positive distance, or infinity if there is none."""
    return float(matrix.min(where=matrix > 0, initial=np.inf))


def select_separated_points(
    points: np.ndarray, separation: float, max_points: int
) -> list[int]:
    """Greedily select up to ``max_points`` rows, each more than ``separation`` from all previously selected rows."""
    selected = []
    is_eligible = np.ones(len(points), dtype=bool)
    while len(selected) < max_points and is_eligible.any():
        selected.append(int(is_eligible.argmax()))
        is_eligible &= distances(points, points[selected[-1]]) > separation
    return selected


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull vertices of planar points in counterclockwise order."""
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    vertices = _lower_hull(points)[:-1] + [
        (-x, -y) for x, y in _lower_hull(-points[::-1])[:-1]
    ]
    return np.array(vertices) if vertices else points[:1]


def _lower_hull(points: np.ndarray) -> list[tuple[float, float]]:
    y_coords = points[:, 1]
    is_candidate = (y_coords == np.minimum.accumulate(y_coords)) | (
        y_coords == np.minimum.accumulate(y_coords[::-1])[::-1]
    )
    chain = []
    for x, y in points[is_candidate].tolist():
        while len(chain) > 1:
            (ax, ay), (bx, by) = chain[-2:]
            if not (bx - ax) * (y - by) - (by - ay) * (x - bx) <= 0:
                break
            chain.pop()
        chain.append((x, y))
    return chain


def planar_diameter(points: np.ndarray) -> float:
    """Return the largest distance between planar points by comparing each hull edge with its antipodal vertices."""
    vertices = convex_hull(points)
    if len(vertices) ** 2 <= _CACHE_BLOCK_VALUES:
        return float(distance_matrix(vertices, vertices).max())
    edges = np.roll(vertices, -1, axis=0) - vertices
    angles = np.arctan2(edges[:, 1], edges[:, 0]) % (2 * np.pi)
    angle_order = np.argsort(angles)
    antipodal = np.searchsorted(angles[angle_order], (angles + np.pi) % (2 * np.pi))
    candidates = angle_order[(antipodal[:, None] + np.arange(-2, 3)) % len(vertices)]
    endpoints = (vertices, np.roll(vertices, -1, axis=0))
    return float(
        max(
            distances(endpoint[:, None], vertices[candidates]).max()
            for endpoint in endpoints
        )
    )


def union_components(
    root: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find over nodes numbered from 0. ``root`` maps each node to its component's lowest node."""
    root = root.copy()
    while (is_disconnected := root[sources] != root[targets]).any():
        sources = root[sources[is_disconnected]]
        targets = root[targets[is_disconnected]]
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    return root


def aggregate_by_group(
    group_ids: np.ndarray, values: np.ndarray, size: int, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate non-negative ``values`` per group, preserving their dtype so that large weights stay exact."""
    totals = np.zeros(size, dtype=values.dtype)
    ufunc.at(totals, group_ids, values)
    return totals


def total_weight(weight: np.ndarray) -> int:
    """Sum the weights, raising on bigint overflow where NumPy would silently wrap around."""
    if (
        weight.sum(dtype=float) > 2.0**62
        and sum(weight.tolist()) > np.iinfo(np.int64).max
    ):
        raise OverflowError("the weights add up to more than a bigint holds")
    return int(weight.sum())
