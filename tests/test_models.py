"""Model tests on adversarial datasets designed to break heuristics that rely on fixed size limits."""

from contextlib import suppress
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from farreach.lineage import as_table, create_local_dataframe, measure
from farreach.models import recommendations
from farreach.models.centers import auto_cluster, fit_centers
from farreach.models.customer_blocks import CustomerBlocks
from farreach.models.suppliers import choose_sites
from tests.support import brute
from tests.support.data import override_limits
from tests.support.rows import (
    generate_clustered_positions,
    make_points_df,
    collect_sorted_rows,
)

PAIRS_SCHEMA = "customer_id long, product_id string"


def generate_clusters_with_outliers(n_clusters, cluster_size, n_outliers):
    rng = np.random.default_rng(n_outliers)
    centers = rng.uniform(-2000, 2000, (n_clusters, 8)).repeat(cluster_size, axis=0)
    outliers = rng.uniform(-20_000, 20_000, (n_outliers, 8))
    return rng.permutation(
        np.vstack([centers + rng.uniform(-5, 5, centers.shape), outliers])
    )


@pytest.mark.parametrize(
    "k, cluster_size, z",
    [(12, 1500, 300), (12, 1500, 1500), (100, 60, 20), (300, 20, 0)],
)
def test_auto_cluster_recovers_k_and_z_with_many_clusters_or_outliers(
    spark, k, cluster_size, z
):
    profiles_df = auto_cluster(
        make_points_df(spark, generate_clusters_with_outliers(k, cluster_size, z)), 8
    )
    assert (
        collect_sorted_rows(profiles_df, "k", "z", "n_members")
        == [(k, z, cluster_size)] * k
    )


@pytest.mark.parametrize("positions, expected", [([], []), ([5, 5, 5], [(1, 0, 3)])])
def test_auto_cluster_handles_empty_input_and_identical_points(
    spark, positions, expected
):
    assert (
        collect_sorted_rows(
            auto_cluster(make_points_df(spark, positions), 1), "k", "z", "n_members"
        )
        == expected
    )


def test_fit_centers_when_outlier_budget_exceeds_distance_matrix_limit(spark):
    positions = generate_clusters_with_outliers(3, 200, 300)
    with override_limits(spark, solver_rows=100):
        centers = fit_centers(
            make_points_df(spark, positions), k=3, z=300, dimension=8
        ).collect()
    points = brute.make_points(positions)
    objective = brute.objective(points, [points[row.center_id] for row in centers], 300)
    assert len(centers) == 3 and centers[0].n_points == 900
    assert centers[0].lower_bound <= objective <= 44 * centers[0].lower_bound


def test_recommend_learns_preferences_for_long_tail_products(spark):
    purchases = [
        (customer, f"staple {product}")
        for customer in range(40)
        for product in range(600)
    ]
    purchases += [
        (customer, f"niche {customer % 2} {product}")
        for customer in range(40)
        for product in range(10)
        if product != customer // 4
    ]
    recommendations_df = recommendations.recommend(
        create_local_dataframe(spark, purchases, PAIRS_SCHEMA), 1
    ).model
    assert collect_sorted_rows(recommendations_df) == [
        (customer, 1, f"niche {customer % 2} {customer // 4}") for customer in range(40)
    ]


def test_paginated_ranking_returns_top_scoring_products(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(90, recommendations.N_FACTORS))
        / np.arange(1, 91)[:, None] ** 0.7
    )
    histories = [
        rng.permutation(90)[: rng.integers(1, 30)].tolist() for _ in range(25)
    ] + [range(88), range(90)]
    products = [
        (str(product), 1, vector.tolist()) for product, vector in enumerate(vectors)
    ]
    products = create_local_dataframe(
        spark, products, "product_id string, buyers long, vector array<double>"
    )
    pairs_df = create_local_dataframe(
        spark,
        [
            (customer, str(product))
            for customer, history in enumerate(histories)
            for product in history
        ],
        PAIRS_SCHEMA,
    )
    expected = []
    for customer, history in enumerate(histories):
        candidates = [
            product
            for product in np.argsort(-vectors @ vectors[history].sum(axis=0))
            if product not in history
        ]
        expected += [
            (customer, rank, str(product))
            for rank, product in enumerate(candidates[:3], start=1)
        ]
    with override_limits(spark, tile_rows=8):
        assert (
            collect_sorted_rows(recommendations.rank_products(pairs_df, products, 3))
            == expected
        )


def test_fit_product_factors_shuffles_less_than_two_vectors_per_pair(spark):
    purchases_df = spark.range(160_000).selectExpr(
        "id div 40 AS customer_id", "string(pmod(hash(id), 1000)) AS product_id"
    )
    pairs_df = as_table(purchases_df.distinct())
    shuffle_file_sizes = {}
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_and_record_shuffle_sizes(*args, **kwargs):
        # Spark cleans up unreferenced shuffle files, so record their sizes after every step.
        result = measure(*args, **kwargs)
        for file in list_shuffle_files() - preexisting_files:
            with suppress(FileNotFoundError):
                shuffle_file_sizes[file] = file.stat().st_size
        return result

    preexisting_files = list_shuffle_files()
    with (
        override_limits(spark, broadcast_bytes=500_000),
        patch.object(type(spark.sparkContext), "defaultParallelism", 4),
        patch.object(recommendations, "measure", measure_and_record_shuffle_sizes),
    ):
        assert recommendations.fit_product_factors(pairs_df).count() == 1000
    assert (
        0
        < sum(shuffle_file_sizes.values()) / pairs_df.count()
        < 2 * 8 * recommendations.N_FACTORS
    )


@pytest.mark.parametrize("tight", [{}, {"task_rows": 20, "broadcast_bytes": 0}])
def test_block_aggregations_match_dense_matrix_products(spark, tight):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 3))
    interactions = rng.random((25, 40)) < 0.1
    interactions[0] = interactions[:, 0] = True
    pairs = [
        (customer, str(product))
        for customer, product in np.argwhere(interactions).tolist()
    ]
    pairs += [(customer, "not listed") for customer in (0, 1, 99)]
    products = [
        (str(product), vector.tolist()) for product, vector in enumerate(vectors)
    ]
    products = measure(
        create_local_dataframe(
            spark, products, "product_id string, vector array<double>"
        )
    )
    with override_limits(spark, **tight):
        blocks = CustomerBlocks(create_local_dataframe(spark, pairs, PAIRS_SCHEMA), 3)
        customer_sums = sorted(
            blocks.customer_totals(products, F.col("vector")).collect()
        )
        product_sums = sorted(
            blocks.product_pulls(products, F.col("vector")).collect(),
            key=lambda row: int(row.product_id),
        )
    cooccurrence = interactions.T @ (
        interactions / interactions.sum(axis=1, keepdims=True)
    )
    np.fill_diagonal(cooccurrence, 0)
    assert [row.customer_id for row in customer_sums] == list(range(25))
    assert [row.buyers for row in product_sums] == interactions.sum(axis=0).tolist()
    np.testing.assert_allclose(
        [row.total for row in customer_sums], interactions @ vectors, rtol=1e-10
    )
    np.testing.assert_allclose(
        [row.vector for row in product_sums], cooccurrence @ vectors, rtol=1e-10
    )


@pytest.mark.parametrize("task_rows", [10**6, 20])
def test_choose_sites_bounds_optimal_objective(spark, task_rows):
    positions = generate_clustered_positions(40, dimension=2)
    site_positions = generate_clustered_positions(12, dimension=2) + 0.5
    points = brute.make_points(positions)
    sites = brute.make_points(site_positions)
    with override_limits(spark, task_rows=task_rows):
        candidates_df = make_points_df(spark, site_positions).toDF(
            "site_id", "features"
        )
        plan = choose_sites(
            make_points_df(spark, positions), candidates_df, k=3, z=4, dimension=2
        )
    selected_sites = [
        sites[site_id] for (site_id,) in collect_sorted_rows(plan.centers, "center_id")
    ]
    optimum = min(
        brute.objective(points, list(subset), 4) for subset in combinations(sites, 3)
    )
    assert len(selected_sites) <= 3
    assert (
        plan.lower_bound
        <= optimum
        <= plan.objective
        == brute.objective(points, selected_sites, 4)
        <= 4 * plan.lower_bound
    )


@pytest.mark.parametrize("places, objective", [([], None), ([3, 0, 9], 0.0)])
def test_choose_sites_handles_no_candidates_and_zero_objective(
    spark, places, objective
):
    sites_df = make_points_df(spark, places).toDF("site_id", "features")
    assert (
        choose_sites(make_points_df(spark, [0, 0, 9, 50]), sites_df, 2, 1, 1).objective
        == objective
    )
