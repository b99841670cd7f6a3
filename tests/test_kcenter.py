"""Tests for k-center clustering on small hand-computed cases and on groups too large for a single task."""

import numpy as np
import pytest

from farreach.models.centers import fit_certified_centers
from farreach.operators import cover, kcenter, objective, traversal
from farreach.operators.nearest import nearest_center
from tests.support import brute
from tests.support.data import override_limits
from tests.support.rows import (
    assert_same_rows,
    make_centers_df,
    generate_clustered_positions,
    make_points_df,
    collect_sorted_rows,
)

SEARCH_COLUMNS = (
    "point_id",
    "first_radius",
    "final_radius",
    "guesses",
    "uncovered_weight",
)


def run_kcenter(spark, positions, k, z, weights=None):
    return collect_sorted_rows(
        kcenter.kcenter_outliers_by_group(
            make_points_df(spark, positions, weights), k, z, 1
        ),
        *SEARCH_COLUMNS
    )


def test_radius_doubles_until_only_outliers_are_uncovered(spark):
    assert run_kcenter(spark, [0, 1, 5, 100, 101, 1000], k=2, z=1) == [
        (0, 0.5, 2.0, 3, 1),
        (3, 0.5, 2.0, 3, 1),
    ]


def test_radius_search_advances_from_zero_initial_radius(spark):
    # At radius 5 the two duplicates form the maximum-weight ball, and its cover radius of 15 misses the last point.
    assert run_kcenter(spark, [0, 0, 10, 20], k=1, z=0) == [(2, 0.0, 10.0, 3, 0)]


def test_outlier_budget_is_weighted_and_zero_weight_groups_get_no_center(spark):
    assert run_kcenter(spark, [0, 2, 100], k=1, z=3, weights=[1, 2, 9]) == [
        (2, 1.0, 1.0, 1, 3)
    ]
    assert run_kcenter(spark, [0, 2], k=1, z=0, weights=[0, 0]) == []


def test_handles_empty_and_all_duplicate_buckets(spark):
    coreset_df = traversal.weighted_coreset(
        make_points_df(spark, [7] * 5), size=4, n_buckets=1, dimension=1
    )
    assert collect_sorted_rows(coreset_df, "point_id", "weight") == [(0, 5)]
    centers_df = kcenter.kcenter_outliers(
        make_points_df(spark, [0, 2, 100]), k=3, z=2, n_buckets=8, dimension=1
    )
    assert collect_sorted_rows(centers_df, "point_id", "covered_weight") == [
        (0, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "k, z, n_buckets", [(0, 0, 1), (1, -1, 1), (1, 0, 0), (1.5, 0, 1), (None, 0, 1)]
)
def test_invalid_arguments_raise_value_error(spark, k, z, n_buckets):
    with pytest.raises(ValueError):
        kcenter.kcenter_outliers(
            make_points_df(spark, [0]), k, z, n_buckets, dimension=1
        )


def test_objective_with_and_without_drop_ties(spark):
    assigned_df = nearest_center(
        make_points_df(spark, [0, 1, 2, -2]), make_centers_df(spark, [0]), 1
    )
    assert collect_sorted_rows(objective.objective(assigned_df, 1)) == [(2.0,)]
    assert collect_sorted_rows(objective.objective(assigned_df, 1, drop_ties=True)) == [
        (2, 1.0)
    ]
    assert collect_sorted_rows(objective.objective(assigned_df, 4)) == [(None,)]


def test_distributed_farthest_first_matches_brute_force(spark):
    positions = generate_clustered_positions(400, dimension=3)
    expected_centers = brute.farthest_first(brute.make_points(positions), 9)
    expected = [
        (index, center.id, center.weight)
        for index, center in enumerate(expected_centers)
    ]
    with override_limits(spark, task_rows=640):
        centers_df = traversal.farthest_first(
            make_points_df(spark, positions).repartition(3), 9, 3
        )
        assert_same_rows(centers_df.select("pick", "point_id", "weight"), expected)


@pytest.mark.parametrize(
    "dimension, radius, task_rows", [(2, 2.0, 10**6), (2, 2.0, 400), (5, 6.0, 400)]
)
def test_single_task_and_multi_pass_greedy_cover_match_brute_force(
    spark, dimension, radius, task_rows
):
    positions = generate_clustered_positions(300, dimension)
    weights = np.arange(300) % 4
    points = brute.make_points(positions, weights)
    expected = brute.greedy_cover(
        points, 4, radius, 0, brute.distance_table(points, points)
    )
    with override_limits(spark, task_rows=task_rows):
        centers_df = cover.greedy_cover(
            make_points_df(spark, positions, weights), 4, radius, dimension
        )
        actual = collect_sorted_rows(
            centers_df, "center_id", "point_id", "newly_covered", "uncovered_after"
        )
    uncovered_weights = weights.sum() - np.cumsum(
        [center.weight for center in expected]
    )
    assert actual == [
        (index, center.id, center.weight, uncovered_weights[index])
        for index, center in enumerate(expected)
    ]


@pytest.mark.parametrize("tree_rows", [20, 1000])
def test_centers_match_brute_force_when_coreset_exceeds_distance_matrix_limit(
    spark, tree_rows
):
    positions = generate_clustered_positions(300, dimension=2)
    centers, *search_stats = brute.solve_over_coresets(
        brute.make_points(positions), k=2, z=9, n_buckets=5
    )
    with override_limits(spark, solver_rows=20, tree_rows=tree_rows):
        actual_df = kcenter.kcenter_outliers(
            make_points_df(spark, positions), k=2, z=9, n_buckets=5, dimension=2
        )
        assert_same_rows(
            actual_df.select(*SEARCH_COLUMNS),
            [(center.id, *search_stats) for center in centers],
        )


def test_certified_centers_bound_optimal_objective(spark):
    positions = generate_clustered_positions(16, dimension=2)
    fit = fit_certified_centers(make_points_df(spark, positions), k=3, z=2, dimension=2)
    assert (
        fit.lower_bound
        <= brute.optimal_objective(brute.make_points(positions), 3, 2)
        <= fit.objective
        <= 4 * fit.lower_bound
    )
