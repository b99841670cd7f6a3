"""Tests that distance joins and neighbourhood queries return the same rows under every execution strategy."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from farreach.lineage import create_local_dataframe
from farreach.operators import balls, components, cover, grid, nets
from farreach.operators.nearest import nearest_center
from farreach.operators.points import valid_points
from tests.support import brute
from tests.support.data import override_limits
from tests.support.rows import (
    assert_same_rows,
    make_centers_df,
    generate_clustered_positions,
    make_points_df,
    collect_sorted_rows,
)

NEAREST_STRATEGIES = {
    "expression": {"inline_terms": 1000},
    "shared tree": {"inline_terms": 0},
    "regions": {"broadcast_bytes": 1500, "task_rows": 160},
}
DENSITY_LIMITS = {"roomy": 10**6, "merged": 1000, "cut": 80}


@pytest.mark.parametrize("strategy", NEAREST_STRATEGIES)
def test_nearest_center_is_exact_and_breaks_ties_by_lowest_id(spark, strategy):
    positions = np.vstack(
        [generate_clustered_positions(200, dimension=2), [[1e9, -1e9]]]
    )
    centers = np.vstack([positions[:28], positions[:2]])
    expected = [
        row[:3]
        for row in brute.labels(
            brute.make_points(positions), brute.make_points(centers), 0
        )
    ]
    with override_limits(spark, **NEAREST_STRATEGIES[strategy]):
        assigned_df = nearest_center(
            make_points_df(spark, positions), make_centers_df(spark, centers), 2
        )
        assert_same_rows(assigned_df.drop("features"), expected)


def test_radii_are_inclusive(spark):
    points_df = make_points_df(spark, [0, 3, 3, np.nextafter(6, 7)])
    assert collect_sorted_rows(grid.radius_self_join(points_df, 3.0, 1)) == [
        (0, 1, 3.0),
        (0, 2, 3.0),
        (1, 2, 0.0),
    ]
    assert collect_sorted_rows(grid.radius_self_join(points_df, 0.0, 1)) == [
        (1, 2, 0.0)
    ]
    assert collect_sorted_rows(
        cover.uncovered_points(points_df, make_centers_df(spark, [3]), 3.0, 1),
        "point_id",
    ) == [(3,)]


def test_empty_centers_leave_points_unassigned_and_uncovered(spark):
    points_df = make_points_df(spark, [0, 3])
    centers_df = make_centers_df(spark, [])
    assert collect_sorted_rows(nearest_center(points_df, centers_df, 1)) == []
    assert collect_sorted_rows(
        cover.uncovered_points(points_df, centers_df, 1e300, 1), "point_id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize("dimension, radius", [(3, 4.0), (40, 33.0)])
def test_radius_join_returns_each_pair_once_in_any_dimension(spark, dimension, radius):
    positions = generate_clustered_positions(150, dimension)
    distances = brute.distance_table(*[brute.make_points(positions)] * 2)
    expected = [
        (*pair, distances[pair])
        for pair in zip(*np.nonzero(np.triu(distances <= radius, 1)))
    ]
    with override_limits(spark, tile_rows=16):
        assert_same_rows(
            grid.radius_self_join(make_points_df(spark, positions), radius, dimension),
            expected,
        )
    assert len(expected) > 50


@pytest.mark.parametrize("crowding", DENSITY_LIMITS)
def test_neighbourhoods_are_exact_on_skewed_data(spark, crowding):
    positions = np.vstack(
        [
            generate_clustered_positions(400, dimension=2),
            np.zeros((200, 2)),
            [[-0.0, 2.0], [1e300, 0.0]],
        ]
    )
    points = brute.make_points(positions)
    points_df = make_points_df(spark, positions)
    ball_sizes = [len(neighbours) for neighbours in brute.find_neighbours(points, 2.0)]
    with override_limits(spark, task_rows=DENSITY_LIMITS[crowding]):
        assert_same_rows(
            balls.ball_weights(points_df, 2.0, 2).select("point_id", "ball_weight"),
            enumerate(ball_sizes),
        )
        assert_same_rows(
            components.radius_components(points_df, 2.0, 2),
            brute.find_connected_components(points, 2.0),
        )
        expected_isolated = [
            (point_id, size - 1)
            for point_id, size in enumerate(ball_sizes)
            if size <= 3
        ]
        assert_same_rows(
            balls.isolated_points(points_df, 2.0, 3, 2).drop("features"),
            expected_isolated,
        )


@pytest.mark.parametrize("n_points", [0, 300])
def test_high_dimensional_radius_net_is_separated_and_covers_all_points(
    spark, n_points
):
    positions = np.vstack(
        [
            generate_clustered_positions(n_points, dimension=6),
            np.zeros((n_points // 2, 6)),
        ]
    )
    with override_limits(spark, tile_rows=16):
        center_ids = [
            center_id
            for (center_id,) in collect_sorted_rows(
                nets.radius_net(make_points_df(spark, positions), 12.0, 6), "center_id"
            )
        ]
    covered = np.linalg.norm(positions[:, None] - positions[center_ids], axis=2) <= 12.0
    assert covered.any(axis=1).all() and covered[center_ids].sum() == len(center_ids)


def test_high_dimensional_float_vectors_use_double_precision(spark):
    positions = (generate_clustered_positions(300, dimension=64) / 7).astype(np.float32)
    points_df = valid_points(
        make_points_df(spark, positions).selectExpr(
            "point_id", "CAST(features AS array<float>)"
        ),
        64,
    )
    points = brute.make_points(positions.astype(float))
    centers_df = points_df.filter("point_id < 200").withColumnRenamed(
        "point_id", "center_id"
    )
    expected_nearest = [row[:3] for row in brute.labels(points, points[:200], 0)]
    assert_same_rows(
        nearest_center(points_df, centers_df, 64).drop("features"), expected_nearest
    )
    expected_isolated = [
        (point_id, len(neighbours) - 1)
        for point_id, neighbours in enumerate(brute.find_neighbours(points, 5.5))
        if len(neighbours) <= 3
    ]
    assert_same_rows(
        balls.isolated_points(points_df, 5.5, 3, 64).drop("features"), expected_isolated
    )
    assert 0 < len(expected_isolated) < len(points)


def test_unvalidated_ragged_vectors_raise_error(spark):
    with pytest.raises(PySparkException, match="valid_points"), override_limits(
        spark, inline_terms=0
    ):
        ragged_df = make_points_df(spark, [[1], [2, 3, 4]]).coalesce(1)
        collect_sorted_rows(
            nearest_center(ragged_df, make_centers_df(spark, [[0, 0]]), 2)
        )


def test_radius_components_connect_chain_across_spatial_partitions(spark):
    chain_df = make_points_df(spark, [*range(600, 0, -1), 602])
    components_df = (
        components.radius_components(chain_df, 1.0, 1).drop("point_id").distinct()
    )
    assert collect_sorted_rows(components_df) == [(0, 600), (600, 1)]


def test_graph_exceeding_task_limit_is_contracted_level_by_level(spark):
    edges_df = create_local_dataframe(
        spark,
        [(node, node + 2) for node in range(600)] + [(-1, -1)],
        "source_id long, target_id long",
    )
    with override_limits(spark, task_rows=24):
        roots = dict(collect_sorted_rows(components.connected_components(edges_df)))
    assert len(set(roots.values())) == 3
    assert roots == {node: roots[node % 2] for node in range(602)} | {-1: -1}
