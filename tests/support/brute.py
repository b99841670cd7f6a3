"""Brute-force reference implementations that follow the algorithm definitions directly, without optimization."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations
from typing import NamedTuple

import numpy as np


class Point(NamedTuple):
    id: int
    features: list[float]
    weight: int = 1
    group: object = None


class Solution(NamedTuple):
    centers: list[Point]
    first_radius: float
    final_radius: float
    guesses: int
    uncovered_weight: int


def make_points(
    positions: np.ndarray, weights: np.ndarray | None = None
) -> list[Point]:
    return [
        Point(row, list(positions[row]), 1 if weights is None else weights[row])
        for row in range(len(positions))
    ]


@np.errstate(over="ignore")
def distance_table(points: list[Point], others: list[Point]) -> np.ndarray:
    left = np.array([point.features for point in points])
    right = np.array([other.features for other in others])
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T)))


def group_points(
    points: Iterable[Point], key: Callable[[Point], object] = lambda point: point.group
) -> dict:
    groups = defaultdict(list)
    for point in points:
        if key(point) is not None:
            groups[key(point)].append(point)
    return dict(sorted(groups.items()))


def nearest_center_distances(points: list[Point], centers: list[Point]) -> list[float]:
    """Return each point's distance to its nearest center, in descending order."""
    return sorted(distance_table(points, centers).min(axis=1).tolist(), reverse=True)


def objective(points: list[Point], centers: list[Point], z: int) -> float | None:
    return nearest_center_distances(points, centers)[z] if len(points) > z else None


def optimal_objective(points: list[Point], k: int, z: int) -> float:
    """Return the optimal objective by exhaustive search over all subsets of ``k`` points."""
    distances = distance_table(points, points)
    subsets = combinations(range(len(points)), min(k, len(points)))
    return min(
        np.sort(distances[list(subset)].min(axis=0))[-z - 1] for subset in subsets
    )


def objective_lower_bound(points: list[Point], k: int, z: int) -> float:
    """Return a lower bound on the optimum, using the fact that two of any ``k + z + 1`` points share a center."""
    centers = farthest_first(points, k + z + 1)
    return (
        nearest_center_distances(centers[-1:], centers[:-1])[0] / 2
        if len(centers) > k + z
        else 0.0
    )


def farthest_first(points: list[Point], size: int) -> list[Point]:
    """Return farthest-first centers in selection order, each with the total weight of the points nearest to it."""
    centers = [points[0]]
    center_distances = [distance_table(points, points[:1])[:, 0]]
    while (
        len(centers) < size
        and (min_distances := np.min(center_distances, axis=0)).max() > 0
    ):
        centers.append(points[min_distances.argmax()])
        center_distances.append(distance_table(points, centers[-1:])[:, 0])
    weights = [0] * len(centers)
    for point, center_index in zip(points, np.argmin(center_distances, axis=0)):
        weights[center_index] += point.weight
    return [center._replace(weight=weight) for center, weight in zip(centers, weights)]


def greedy_cover(
    points: list[Point], k: int, radius: float, alpha: float, distances: np.ndarray
) -> list[Point]:
    """Return greedy centers in selection order, each with the total weight of the points it newly covers."""
    uncovered_weights = np.array([point.weight for point in points])
    centers = []
    while len(centers) < k and uncovered_weights.any():
        best_index = (
            np.where(distances <= (1 + 2 * alpha) * radius, uncovered_weights, 0)
            .sum(axis=1)
            .argmax()
        )
        covered = distances[best_index] <= (3 + 4 * alpha) * radius
        centers.append(
            points[best_index]._replace(weight=int(uncovered_weights[covered].sum()))
        )
        uncovered_weights[covered] = 0
    return centers


def solve(points: list[Point], k: int, z: int, alpha: float) -> Solution:
    distances = distance_table(points, points)
    total_weight = sum(point.weight for point in points)
    first_indexes = range(min(k + z + 1, len(points)))
    radii = [
        min((distances[pair] for pair in combinations(first_indexes, 2)), default=0.0)
        / 2
    ]
    while True:
        centers = greedy_cover(points, k, radii[-1], alpha, distances)
        if (
            uncovered_weight := total_weight - sum(center.weight for center in centers)
        ) <= z:
            return Solution(centers, radii[0], radii[-1], len(radii), uncovered_weight)
        radii.append(2 * radii[-1] or distances[distances > 0].min() / 2)


def solve_over_coresets(
    points: list[Point], k: int, z: int, n_buckets: int
) -> Solution:
    buckets = group_points(points, lambda point: point.id % n_buckets)
    return solve(
        [
            center
            for bucket in buckets.values()
            for center in farthest_first(bucket, k + z + 1)
        ],
        k,
        z,
        alpha=2,
    )


def labels(
    points: list[Point], centers: list[Point], z: int
) -> list[tuple[int, int, float, bool]]:
    """Return (id, nearest center index, distance, outlier flag) for each point."""
    distances = distance_table(points, centers)
    ranked = sorted(
        zip(
            -distances.min(axis=1),
            [point.id for point in points],
            distances.argmin(axis=1),
        )
    )
    return [
        (point_id, center, -neg_distance, rank < z)
        for rank, (neg_distance, point_id, center) in enumerate(ranked)
    ]


def find_neighbours(points: list[Point], radius: float) -> list[np.ndarray]:
    """Return, for each point, the indexes of the points within ``radius``."""
    chunk_size = math.ceil(100_000 / len(points))
    chunks = (
        distance_table(points[start : start + chunk_size], points)
        for start in range(0, len(points), chunk_size)
    )
    return [np.flatnonzero(row <= radius) for chunk in chunks for row in chunk]


def find_connected_components(
    points: list[Point], radius: float
) -> list[tuple[int, int, int]]:
    """Return (id, lowest id in its component, component size) for each point, linking points within ``radius``."""
    neighbours = find_neighbours(points, radius)
    visited = set()
    rows = []
    for start in range(len(points)):
        if start not in visited:
            visited.add(start)
            component = [start]
            for index in component:
                unvisited = set(neighbours[index].tolist()) - visited
                visited |= unvisited
                component += unvisited
            rows += [
                (points[index].id, points[start].id, len(component))
                for index in component
            ]
    return rows


def has_feasible_assignment(allowed: np.ndarray, capacities: list[int]) -> bool:
    """Return whether every row can be assigned to an allowed column without exceeding the capacities.

    Checks Hall's condition on every subset of columns.
    """
    column_masks = 1 << np.arange(len(capacities))
    slack = -np.bincount(allowed @ column_masks, minlength=2 * column_masks[-1])
    slack[column_masks] += capacities
    slack = slack.reshape([2] * len(capacities))
    for axis in range(slack.ndim):
        slack = slack.cumsum(axis=axis)
    return bool((slack >= 0).all())
