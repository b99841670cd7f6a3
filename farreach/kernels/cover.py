"""Greedy covering algorithms for a weighted point set that fits in a single task.

The greedy rule is that of Charikar, Khuller, Mount and Narasimhan (2001); the enlarged radii for weighted
summaries follow Ceccarello, Pietracaprina and Pucci (2019).
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from farreach.kernels.geometry import (
    distance_matrix,
    distances,
    least_positive,
    total_weight,
)
from farreach.kernels.kdtree import CenterTree
from farreach.kernels.neighbours import sum_weights_within_radius
from farreach.kernels.traversal import farthest_first_traversal


class Cover(NamedTuple):
    """Center row indices in selection order, their ball weights when selected, and the weight each newly covered."""

    centers: list[int]
    ball_weights: list[int]
    covered: list[int]


def radius_factors(alpha: float) -> tuple[float, float]:
    """Return the multipliers that turn a radius guess into the ball radius and the cover radius."""
    return 1.0 + 2.0 * alpha, 3.0 + 4.0 * alpha


def cover_by_matrix(
    matrix: np.ndarray,
    weight: np.ndarray,
    k: int,
    ball_radius: float,
    cover_radius: float,
) -> Cover:
    """Compute the greedy cover of a point set small enough for a full distance matrix."""
    in_ball = matrix <= ball_radius
    return _cover_greedily(
        weight,
        k,
        lambda rows: np.einsum("ij,i->j", in_ball[rows], weight[rows]),
        lambda center, rows: matrix[center, rows] <= cover_radius,
    )


def cover_by_tree(
    points: np.ndarray,
    weight: np.ndarray,
    k: int,
    ball_radius: float,
    cover_radius: float,
    candidates: np.ndarray | None = None,
) -> Cover:
    """Compute the same cover as ``cover_by_matrix`` in linear memory. Centers come from ``candidates``, if given."""
    candidates = points if candidates is None else candidates
    return _cover_greedily(
        weight,
        k,
        lambda rows: sum_weights_within_radius(
            candidates, points[rows], weight[rows], ball_radius
        ),
        lambda center, rows: distances(points[rows], candidates[center])
        <= cover_radius,
    )


def initial_radius_guess(matrix: np.ndarray) -> float:
    """Return half the minimum distance between two different rows, or 0 for a single row."""
    if len(matrix) == 1:
        return 0.0
    return float(matrix[~np.eye(len(matrix), dtype=bool)].min()) / 2


def cover_by_doubling(
    group: dict, k: int, z: int, alpha: float, matrix_rows: float = np.inf
) -> dict:
    """Double the radius guess until at most ``z`` of the weight is uncovered, and return that cover.

    Groups with more than ``matrix_rows`` rows use k-d trees instead of a distance matrix, with the same result.
    """
    features = group["features"]
    weight = group["weight"]
    weight_sum = total_weight(group["weight"])
    ball_factor, cover_factor = radius_factors(alpha)
    if len(features) <= matrix_rows:
        matrix = distance_matrix(features, features)
        initial_radius, get_min_distance = initial_radius_guess(
            matrix[: k + z + 1, : k + z + 1]
        ), partial(least_positive, matrix)
        compute_cover, min_cover_radius = partial(cover_by_matrix, matrix), 0.0
    else:
        initial_radius, get_min_distance = _min_pairwise_distance(
            features[: k + z + 1]
        ) / 2, partial(_min_positive_distance, features)
        # Tree searches are slow enough that it pays to skip guesses whose cover radius is provably too small.
        compute_cover, min_cover_radius = partial(
            cover_by_tree, features
        ), farthest_first_lower_bound(features[weight > 0], k, z) * (1 - 1e-9)
    attempts = (
        (
            n_guesses,
            radius,
            compute_cover(weight, k, ball_factor * radius, cover_factor * radius),
        )
        for n_guesses, radius in enumerate(
            _iter_radius_guesses(initial_radius, get_min_distance), start=1
        )
        if cover_factor * radius >= min_cover_radius
    )
    n_guesses, radius, cover = next(
        attempt for attempt in attempts if weight_sum - sum(attempt[-1].covered) <= z
    )
    return {
        "center_id": np.arange(len(cover.centers)),
        "point_id": group["point_id"][cover.centers],
        "features": features[cover.centers],
        "covered_weight": np.array(cover.covered, dtype=np.int64),
        "first_radius": initial_radius,
        "final_radius": radius,
        "guesses": n_guesses,
        "uncovered_weight": weight_sum - sum(cover.covered),
    }


def farthest_first_lower_bound(features: np.ndarray, k: int, z: int) -> float:
    """Return a lower bound on the objective: two of the first ``k + z + 1`` farthest-first picks share a center."""
    gaps = (
        farthest_first_traversal(features, k + z + 1)[1]
        if len(features) > k + z
        else ()
    )
    return gaps[-1] / 2 if len(gaps) > k + z else 0.0


def _iter_radius_guesses(
    radius: float, get_min_distance: Callable[[], float]
) -> Iterator[float]:
    while True:
        yield radius
        radius = 2 * radius or get_min_distance() / 2


def _nearest_neighbour_distances(features: np.ndarray) -> np.ndarray:
    rows = np.arange(len(features))
    return CenterTree(rows, features).nearest(features, excluded=rows)[1]


def _min_pairwise_distance(features: np.ndarray) -> float:
    return (
        float(_nearest_neighbour_distances(features).min())
        if len(features) > 1
        else 0.0
    )


def _min_positive_distance(features: np.ndarray) -> float:
    return least_positive(
        _nearest_neighbour_distances(np.unique(features + 0.0, axis=0))
    )


def _cover_greedily(
    weight: np.ndarray,
    k: int,
    compute_ball_weights: Callable[[np.ndarray], np.ndarray],
    is_covered: Callable[[int, np.ndarray], np.ndarray],
) -> Cover:
    """Select centers greedily, computing ball weights once and then subtracting the newly covered weight."""
    uncovered_rows = np.flatnonzero(weight)
    cover = Cover([], [], [])
    ball_weight = compute_ball_weights(uncovered_rows)
    while len(uncovered_rows):
        center = ball_weight.argmax()
        covered_mask = is_covered(center, uncovered_rows)
        covered_rows = uncovered_rows[covered_mask]
        uncovered_rows = uncovered_rows[~covered_mask]
        cover.centers.append(center)
        cover.ball_weights.append(ball_weight[center])
        cover.covered.append(weight[covered_rows].sum())
        if len(cover.centers) == k or not len(uncovered_rows):
            break
        ball_weight -= compute_ball_weights(covered_rows)
    return cover
