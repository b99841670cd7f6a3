"""Properties of the steps that run inside tasks, on random points with many ties."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farreach.kernels import cover, doubling, fit, geometry, neighbours
from farreach.kernels.kdtree import CenterTree
from tests.support import brute

deterministic_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
radii = st.sampled_from([0.0, 1.0, 2.0, 5.0, 13.0, 1e4])


@st.composite
def clouds(draw, most: int, least: int = 1, dimensions: tuple[int, ...] = (1, 2, 3, 8)):
    """Whole-numbered points in a few clumps."""
    chance = np.random.default_rng(draw(st.integers(0, 2**32)))
    size = chance.integers(least, most + 1)
    dimension = draw(st.sampled_from(dimensions))
    clumps = chance.integers(-200, 200, (draw(st.integers(1, 6)), dimension))
    spread = draw(st.sampled_from([1, 4, 30]))
    return np.round(
        chance.choice(clumps, size) + chance.normal(0, spread, (size, dimension))
    )


def compute_pairwise_distances(cloud):
    return brute.distance_table(brute.make_points(cloud), brute.make_points(cloud))


@deterministic_settings
@given(clouds(600, least=4))
def test_the_tree_finds_the_nearest_center_with_the_lowest_id(cloud):
    ids = np.arange(len(cloud) // 2)
    tree = CenterTree(ids, cloud[ids])
    table = compute_pairwise_distances(cloud)[:, ids]
    nearest, least = tree.nearest(cloud)
    assert np.array_equal(nearest, table.argmin(axis=1)) and np.array_equal(
        least, table.min(axis=1)
    )
    table[np.arange(len(cloud)), nearest] = np.inf
    assert np.array_equal(
        tree.nearest(cloud, excluded=nearest)[0], table.argmin(axis=1)
    )


@deterministic_settings
@given(clouds(700), radii)
def test_ball_sums_are_exact_beyond_the_precision_of_doubles(cloud, radius):
    weight = np.arange(len(cloud)) % 3 * (2**52 + 1)
    expected = (compute_pairwise_distances(cloud)[::2] <= radius) @ weight
    assert np.array_equal(
        neighbours.sum_weights_within_radius(cloud[::2], cloud, weight, radius),
        expected,
    )


@deterministic_settings
@given(clouds(700), radii)
def test_chain_labels_match_a_search_of_the_whole_graph(cloud, radius):
    labels = neighbours.label_connected_components(cloud, radius)
    matches = {
        (labels[row], component)
        for row, component, _ in brute.find_connected_components(
            brute.make_points(cloud), radius
        )
    }
    assert (
        len(matches) == len(set(labels)) == len({component for _, component in matches})
    )


@deterministic_settings
@given(clouds(500), radii, st.integers(1, 5))
def test_both_covers_follow_the_greedy_rule(cloud, radius, k):
    weight = np.arange(len(cloud)) % 4
    table = compute_pairwise_distances(cloud)
    expected = brute.greedy_cover(brute.make_points(cloud, weight), k, radius, 0, table)
    found = cover.cover_by_matrix(table, weight, k, radius, 3 * radius)
    assert list(zip(found.centers, found.covered)) == [
        (center.id, center.weight) for center in expected
    ]
    assert cover.cover_by_tree(cloud, weight, k, radius, 3 * radius) == found


@deterministic_settings
@given(clouds(400, dimensions=(2,)), st.booleans())
def test_the_diameter_is_the_largest_distance(cloud, on_a_circle):
    if on_a_circle:
        angles = cloud[:, 0] + np.arange(len(cloud))
        cloud = np.column_stack([np.cos(angles), np.sin(angles)])
    assert geometry.planar_diameter(cloud) == compute_pairwise_distances(cloud).max()


@deterministic_settings
@given(clouds(12, least=4), st.integers(1, 3), st.integers(0, 3))
def test_a_fit_brackets_the_true_optimum(cloud, k, z):
    points = brute.make_points(cloud)
    found = fit.fit_summary(cloud, np.ones(len(cloud), dtype=np.int64), k, z, reach=0.0)
    optimum = brute.optimal_objective(points, k, z)
    achieved = brute.objective(points, [points[row] for row in found.centers], z)
    assert (
        found.lower_bound <= optimum <= achieved <= min(found.upper_bound, 4 * optimum)
    )


@deterministic_settings
@given(clouds(30, least=4), st.integers(1, 2), st.integers(0, 2), st.integers(1, 8))
def test_a_streamed_summary_stays_small_and_good_for_any_chunking(
    cloud, k, z, chunk_rows
):
    state = b""
    dimension = cloud.shape[1]
    points = brute.make_points(cloud)
    for ids in np.array_split(np.arange(len(cloud)), -(-len(cloud) // chunk_rows)):
        chunk = doubling.serialize_summary(
            doubling.summarize_chunk(
                {"point_id": ids, "features": cloud[ids]}, k + z, z + 1
            )
        )
        summary = doubling.merge_summaries(
            doubling.deserialize_summaries([state, chunk], dimension), k + z, z + 1
        )
        state = doubling.serialize_summary(summary)
    assert len(summary["cell"]) <= (k + z) * (z + 1) and summary["weight"].sum() == len(
        cloud
    )
    representatives = [points[row] for row in set(summary["cell"])]
    assert (
        brute.nearest_center_distances(points, representatives)[0]
        <= summary["reach"].max()
        <= 8 * brute.optimal_objective(points, k + z, 0)
    )
    centers = [
        points[row]
        for row in doubling.select_summary_centers(summary, k, z)["center_id"]
    ]
    assert brute.objective(
        points, centers, z
    ) <= doubling.APPROXIMATION_FACTOR * brute.optimal_objective(points, k, z)


def test_weights_beyond_a_bigint_are_refused():
    with pytest.raises(OverflowError):
        geometry.total_weight(np.array([2**62, 2**62]))


@deterministic_settings
@given(clouds(120), st.integers(1, 4), st.integers(0, 6), st.sampled_from([0.0, 2.0]))
def test_doubling_with_trees_equals_doubling_with_a_matrix(cloud, k, z, alpha):
    group = {
        "point_id": np.arange(len(cloud)),
        "features": cloud,
        "weight": np.arange(len(cloud)) % 3,
    }
    by_matrix, by_trees = (
        cover.cover_by_doubling(group, k, z, alpha, rows) for rows in (len(cloud), 0)
    )
    assert all(np.array_equal(by_matrix[name], by_trees[name]) for name in by_matrix)
