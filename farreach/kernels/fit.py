"""Center selection and cluster count estimation on a summary that fits in a single task."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from farreach.kernels.cover import cover_by_matrix, farthest_first_lower_bound
from farreach.kernels.geometry import (
    distance_matrix,
    least_positive,
    aggregate_by_group,
)
from farreach.kernels.traversal import farthest_first_traversal

# Fitting a summary of this many rows takes only milliseconds, so a smaller one has no benefit.
MIN_SUMMARY_SIZE = 256

_RADIUS_STEP = 1.02
_REFINEMENT_PASSES = 3
_MIN_SEPARATION_RATIO = 2.5
_OUTLIER_SATURATION_FACTOR = 8


class FitResult(NamedTuple):
    """Row indices of the selected centers, an upper bound on their objective, and a lower bound on the optimum."""

    centers: list[int]
    upper_bound: float
    lower_bound: float


class NaturalGroups(NamedTuple):
    """Each group's row index, whether it has enough weight for a cluster, and whether the groups are well separated."""

    rows: np.ndarray
    is_heavy: np.ndarray
    is_clear: bool


def fit_summary(
    features: np.ndarray, weight: np.ndarray, k: int, z: int, reach: float
) -> FitResult:
    """Select up to ``k`` centers for the summarized points, each of which is within ``reach`` of its summary row.

    Two binary searches over the radius produce candidate covers. The first enlarges its balls by the summary's
    ``reach``, so every radius at or above the optimum is feasible: its result is within ``3 * optimum + 5 * reach``,
    and an infeasible radius proves the lower bound. The second's result is within four times the optimum of the
    summary's own rows. The best cover found by either search is then refined.
    """
    matrix = distance_matrix(features, features)
    weight_sum = weight.sum()
    candidate_covers = []

    def is_feasible(ball_radius: float, cover_radius: float) -> bool:
        centers, _, covered = cover_by_matrix(
            matrix, weight, k, ball_radius, cover_radius
        )
        candidate_covers.append(centers)
        return bool(weight_sum - sum(covered) <= z)

    def is_feasible_with_reach(radius: float) -> bool:
        return is_feasible(radius + 2 * reach, 3 * radius + 4 * reach)

    lower_bound = 0.0
    if not is_feasible_with_reach(0.0):
        log_range = np.log(
            np.minimum(
                [reach / 4 or least_positive(matrix), matrix.max()], np.finfo(float).max
            )
        )
        radii = np.exp(
            np.arange(
                log_range[0],
                log_range[1] + 2 * np.log(_RADIUS_STEP),
                np.log(_RADIUS_STEP),
            )
        )
        lower_bound = radii[
            max(0, bisect_left(radii, True, key=is_feasible_with_reach) - 1)
        ]
    bisect_left(
        np.unique(matrix), True, key=lambda radius: is_feasible(radius, 2 * radius)
    )

    lower_bound = max(lower_bound, farthest_first_lower_bound(features, k, z))
    best_centers = min(
        candidate_covers,
        key=lambda centers: _compute_objective(matrix[centers].min(axis=0), weight, z),
    )
    best_centers = _refine_centers(matrix, weight, best_centers, k, z)
    return FitResult(
        best_centers,
        _compute_objective(matrix[best_centers].min(axis=0), weight, z) + reach,
        lower_bound * (1 - 1e-9),
    )


def find_natural_groups(
    features: np.ndarray, weight: np.ndarray, spare: float, is_complete: bool
) -> NaturalGroups:
    """Find the separated groups in a summary; low-weight groups totalling at most ``spare`` may be outliers.

    Farthest-first gaps drop sharply once every separated group has a pick. Group weights are computed at the last
    such drop, and the largest ratio between consecutive weights separates clusters from outliers. Without a sharp
    drop, the summary may be saturated with outliers: most of its rows then have negligible weight and are marked as
    not heavy. If ``is_complete``, the summary holds every distinct position, so its sharpest drop is always used.
    """
    pick_rows, gaps, _, _ = farthest_first_traversal(features, len(features))
    gap_ratios = np.minimum(
        np.append(1.0, np.nan_to_num(gaps[1:-1]) / gaps[2:]), _MIN_SEPARATION_RATIO
    )
    n_groups = len(gap_ratios) - int(gap_ratios[::-1].argmax())
    is_separated = is_complete or gap_ratios.max() == _MIN_SEPARATION_RATIO
    if (
        not is_separated
        and _OUTLIER_SATURATION_FACTOR * np.median(weight) <= weight.mean()
    ):
        ascending_order = np.argsort(weight, kind="stable")
        is_low_weight = (2 * weight[ascending_order] <= weight.mean()) & (
            weight[ascending_order].cumsum() <= spare
        )
        if is_low_weight.any():
            return NaturalGroups(ascending_order, ~is_low_weight, False)

    group_weights = aggregate_by_group(
        farthest_first_traversal(features, n_groups)[2], weight, n_groups
    )
    descending_order = np.argsort(-group_weights, kind="stable")
    group_weights = group_weights[descending_order]
    weight_ratios = (
        group_weights
        / np.append(group_weights[1:], 1)
        * (group_weights.sum() - group_weights.cumsum() <= spare)
    )
    return NaturalGroups(
        pick_rows[descending_order],
        np.arange(n_groups) <= weight_ratios.argmax(),
        bool(is_separated),
    )


def _compute_objective(min_distances: np.ndarray, weight: np.ndarray, z: int) -> float:
    descending_order = np.argsort(-min_distances)
    n_outlier_rows = np.searchsorted(weight[descending_order].cumsum(), z, side="right")
    return (
        min_distances[descending_order[n_outlier_rows]]
        if n_outlier_rows < len(min_distances)
        else 0.0
    )


def _refine_centers(
    matrix: np.ndarray, weight: np.ndarray, centers: list[int], k: int, z: int
) -> list[int]:
    """Place unused centers at the farthest inliers, then recenter each cluster. Neither step worsens the objective."""
    for _ in range(_REFINEMENT_PASSES):
        min_distances = matrix[centers].min(axis=0)
        while (radius := _compute_objective(min_distances, weight, z)) > 0 and len(
            centers
        ) < k:
            centers = [*centers, np.argmax(min_distances == radius)]
            np.minimum(min_distances, matrix[centers[-1]], out=min_distances)
        labels = np.where(min_distances <= radius, matrix[centers].argmin(axis=0), -1)
        members = [np.flatnonzero(labels == index) for index in range(len(centers))]
        centers = [
            rows[matrix[np.ix_(rows, rows)].max(axis=1).argmin()] for rows in members
        ]
    return centers
