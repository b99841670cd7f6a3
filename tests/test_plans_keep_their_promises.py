"""Check that plans with multiple valid outputs report correct metrics and meet their quality guarantees."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from farreach.plans import clustering, evaluation, geometry, popularity, streams
from farreach.plans.inputs_sql import (
    MEASUREMENTS,
    PICKUPS,
    PICKUPS_BY_DEPOT,
    PURCHASES,
    SITES,
)
from farreach.plans.popularity_sql import PRODUCT_POPULARITY
from tests.support import brute
from tests.support.rows import assert_same_rows, collect_sorted_rows


def validate_and_get_centers(points, center_ids, k):
    """Return the points with the given IDs, asserting there are 1 to k, at distinct positions and in input order."""
    unique_ids = set(center_ids)
    centers = [point for point in points if point.id in unique_ids]
    assert [center.id for center in centers] == list(center_ids)
    assert (
        1 <= len({tuple(center.features) for center in centers}) == len(center_ids) <= k
    )
    return centers


def assert_estimates_within_tolerance(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(5, 0.2 * exact) for error, exact in errors)
    assert np.mean([error <= max(2, 0.05 * exact) for error, exact in errors]) >= 0.95


def test_approx_product_popularity_is_within_tolerance(spark, data):
    rows = collect_sorted_rows(popularity.approx_product_popularity(spark, data.folder))
    assert {row[:2] for row in rows} == set(
        data.rows(f"SELECT product_id, count(*) FROM {PURCHASES} GROUP BY ALL")
    )
    assert_estimates_within_tolerance(
        {product: estimate for product, _, estimate in rows},
        dict(data.rows(PRODUCT_POPULARITY)),
    )


def test_sketch_rollup_estimates_distinct_customers_per_quarter(spark, data):
    exact_counts = data.rows(
        f"""SELECT product_id, date_trunc('quarter', invoice_ts)::DATE, count(DISTINCT customer_id)
            FROM {PURCHASES} WHERE invoice_ts IS NOT NULL GROUP BY ALL"""
    )
    estimates = collect_sorted_rows(
        popularity.popularity_sketch_rollup(spark, data.folder)
    )
    assert_estimates_within_tolerance(
        *({row[:2]: row[2] for row in rows} for rows in (estimates, exact_counts))
    )


def test_approx_top_products_include_all_products_well_above_cutoff(spark, data):
    exact_counts = dict(data.rows(PRODUCT_POPULARITY))
    rows = collect_sorted_rows(popularity.approx_top_products(spark, data.folder))
    cutoff = sorted(exact_counts.values())[-20]
    estimates = {product: estimate for _, product, estimate in rows}
    assert [row[0] for row in sorted(rows, key=lambda row: (-row[2], row[1]))] == list(
        range(1, 21)
    )
    assert all(
        product in estimates
        for product, exact in exact_counts.items()
        if exact > 1.1 * cutoff
    )
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.9 * cutoff
        assert abs(estimate - exact_counts[product]) <= max(
            2, 0.05 * exact_counts[product]
        )


def test_approx_objective_is_within_rank_tolerance(spark, data):
    distances = [
        row[0]
        for row in data.rows(f"SELECT distance FROM {PICKUPS_BY_DEPOT} ORDER BY 1 DESC")
    ]
    rank_tolerance = -(-len(distances) // 5000) + 1
    rows = collect_sorted_rows(evaluation.approx_kcenter_objective(spark, data.folder))
    assert [row[:2] for row in rows] == [
        (permille, len(distances) * permille // 1000) for permille in (1, 10, 50, 100)
    ]
    for _, z, estimate in rows:
        assert (
            distances[z + rank_tolerance]
            <= estimate
            <= distances[max(0, z - rank_tolerance)]
        )


def test_approx_ball_weights_are_bounded_by_inner_and_outer_radius_counts(spark, data):
    points = data.points(PICKUPS)
    estimates = collect_sorted_rows(geometry.approx_ball_weights(spark, data.folder))
    assert [row[0] for row in estimates] == [point.id for point in points]
    for (_, estimate), inner, outer in zip(
        estimates,
        brute.find_neighbours(points, 0.04),
        brute.find_neighbours(points, 0.06),
    ):
        assert len(inner) <= estimate <= len(outer)


def test_radius_net_centers_are_separated_and_cover_all_pickups(spark, data):
    points = data.points(PICKUPS)
    rows = collect_sorted_rows(geometry.radius_net(spark, data.folder))
    centers = validate_and_get_centers(
        points, sorted({row[1] for row in rows}), len(points)
    )
    assert all(
        len(neighbours) == 1 for neighbours in brute.find_neighbours(centers, 0.02005)
    )
    assert max(row[2] for row in rows) <= 0.02005
    assignments = brute.labels(points, centers, 0)
    assert rows == sorted(
        (point_id, centers[index].id, distance)
        for point_id, index, distance, _ in assignments
    )


def test_monthly_centers_meet_approximation_bound_and_report_correct_drift(spark, data):
    points_by_month = brute.group_points(
        data.points(MEASUREMENTS, "date_trunc('month', seen_at)::DATE")
    )
    rows = collect_sorted_rows(clustering.monthly_center_drift(spark, data.folder))
    centers_by_month = {}
    assert [row[:2] for row in rows] == [
        (month, len(points)) for month, points in points_by_month.items()
    ]
    for month, _, center_ids, objective, drift in rows:
        centers_by_month[month] = validate_and_get_centers(
            points_by_month[month], center_ids, 12
        )
        assert objective == brute.objective(
            points_by_month[month], centers_by_month[month], 10
        )
        if lower_bound := brute.objective_lower_bound(points_by_month[month], 12, 10):
            assert objective <= 24 * lower_bound
        previous_centers = centers_by_month.get(
            (month - timedelta(days=1)).replace(day=1)
        )
        assert drift == (
            previous_centers
            and brute.nearest_center_distances(
                centers_by_month[month], previous_centers
            )[0]
        )


def test_sampled_kcenter_meets_approximation_bound_and_is_deterministic(spark, data):
    points = data.points(MEASUREMENTS)
    rows = collect_sorted_rows(clustering.sampled_kcenter(spark, data.folder))
    [(n_points, z, center_ids, objective)] = rows
    assert (n_points, z) == (len(points), len(points) // 100)
    assert objective == brute.objective(
        points, validate_and_get_centers(points, center_ids, 12), z
    )
    assert objective <= 8 * brute.objective_lower_bound(points, 12, z // 2)
    assert collect_sorted_rows(clustering.sampled_kcenter(spark, data.folder)) == rows


def test_kcenter_tight_objective_is_within_four_times_lower_bound(spark, data):
    points = data.points(MEASUREMENTS)
    [(n_points, center_ids, objective, lower_bound)] = collect_sorted_rows(
        clustering.kcenter_tight(spark, data.folder)
    )
    assert (n_points, objective) == (
        len(points),
        brute.objective(points, validate_and_get_centers(points, center_ids, 12), 50),
    )
    assert lower_bound <= objective <= 4 * lower_bound


def test_choose_k_and_z_separates_clusters_from_outliers(spark, data):
    points = data.points(MEASUREMENTS)
    rows = clustering.choose_k_and_z(spark, data.folder).collect()
    k = rows[0].k
    z = rows[0].z
    radius = max(row.radius for row in rows)
    centers = validate_and_get_centers(
        points, sorted(row.center_point_id for row in rows), k
    )
    assert (
        sum(row.n_members for row in rows),
        sum(row.n_outliers for row in rows),
    ) == (len(points) - z, z)
    assert radius == brute.objective(points, centers, z)
    assert k > 1 and all(
        len(neighbours) == 1
        for neighbours in brute.find_neighbours(centers, 2 * radius)
    )
    assert (
        0 < z < len(points) / 10
        and brute.objective(points, centers, z - 1) > 2 * radius
    )


def test_site_selection_assigns_each_pickup_to_nearest_saved_site(spark, data, output):
    points = data.points(PICKUPS)
    assigned_df = clustering.site_selection_job(spark, data.folder, output)
    plan_rows = spark.read.parquet(f"{output}/plan").orderBy("site_id").collect()
    z = len(points) // 10
    sites = validate_and_get_centers(
        data.points(SITES, key="site_id"), [row.site_id for row in plan_rows], 12
    )
    objective = brute.objective(points, sites, z)
    assert {(row.k, row.z, row.objective) for row in plan_rows} == {(12, z, objective)}
    assert objective <= 4 * plan_rows[0].lower_bound
    labels = brute.labels(points, sites, z)
    assert_same_rows(
        assigned_df,
        [
            (point_id, sites[index].id, *rest, objective)
            for point_id, index, *rest in labels
        ],
    )


def test_novelty_detector_fits_on_training_data_only(spark, data, output):
    points = data.points(
        f"{MEASUREMENTS} WHERE seen_at IS NOT NULL", "seen_at < '2024-08-01'"
    )
    train_points = brute.group_points(points)[True]
    scored_df = clustering.novelty_detector(spark, data.folder, output)
    centers = validate_and_get_centers(
        train_points,
        [
            row[0]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{output}/model"), "center_id"
            )
        ],
        12,
    )
    threshold = brute.objective(train_points, centers, 50)
    is_training = {point.id: point.group for point in points}
    assert threshold <= 24 * brute.objective_lower_bound(train_points, 12, 50)
    expected = [
        (
            point_id,
            is_training[point_id],
            centers[index].id,
            distance,
            threshold,
            distance > threshold,
        )
        for point_id, index, distance, _ in brute.labels(points, centers, 0)
    ]
    assert_same_rows(scored_df, expected)


def test_prototype_classifier_accuracy_is_close_to_nearest_neighbour_baseline(
    spark, data, output
):
    points = data.points(MEASUREMENTS, "label")
    rows = collect_sorted_rows(
        clustering.prototype_classifier(spark, data.folder, output)
    )
    splits = brute.group_points(
        points,
        lambda p: "unlabelled" if p.group is None else "train" if p.id % 5 else "test",
    )
    assert [row[:2] for row in rows] == sorted(
        (point.id, name) for name in splits for point in splits[name]
    )
    prototype_labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output}/prototypes"), "center_id", "predicted_label"
        )
    )
    prototypes = validate_and_get_centers(splits["train"], list(prototype_labels), 500)
    nearest_ids = [
        prototypes[index].id
        for _, index, _, _ in sorted(brute.labels(points, prototypes, 0))
    ]
    assert [row[2:] for row in rows] == [
        (prototype_id, prototype_labels[prototype_id]) for prototype_id in nearest_ids
    ]

    predictions = {row[0]: row[3] for row in rows}
    accuracy = np.mean(
        [predictions[point.id] == point.group for point in splits["test"]]
    )
    neighbour_indices = brute.distance_table(splits["test"], splits["train"]).argmin(
        axis=1
    )
    baseline_accuracy = np.mean(
        [
            splits["train"][index].group == point.group
            for point, index in zip(splits["test"], neighbour_indices)
        ]
    )
    assert accuracy >= baseline_accuracy - 0.05
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/accuracy"), "accuracy"
    ) == [(accuracy,)]


def test_recommendations_exclude_past_purchases_and_predict_holdout_purchases(
    spark, data, sample_data, output
):
    pairs_sql_prefix = (
        f"SELECT DISTINCT customer_id, product_id FROM {PURCHASES} WHERE invoice_ts"
    )
    train_pairs = data.rows(f"{pairs_sql_prefix} < '2024-08-01'")
    holdout_pairs = set(data.rows(f"{pairs_sql_prefix} >= '2024-08-01'"))
    buyer_counts = Counter(product for _, product in train_pairs)
    histories = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product in train_pairs:
        histories[customer].add(product)
    for customer, rank, product in collect_sorted_rows(
        popularity.product_recommendations(spark, data.folder, output)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])

    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    assert recommended.keys() <= histories.keys()
    for customer, history in histories.items():
        candidates = [
            product for product in popularity_ranking if product not in history
        ]
        assert (
            len(set(recommended[customer]).intersection(candidates))
            == len(recommended[customer])
            == len(candidates[:10])
        )
        hits["model"] += sum(
            (customer, product) in holdout_pairs for product in recommended[customer]
        )
        hits["popularity"] += sum(
            (customer, product) in holdout_pairs for product in candidates[:10]
        )
    assert (
        dict(
            collect_sorted_rows(spark.read.parquet(f"{output}/hits"), "ranking", "hits")
        )
        == hits
    )
    # Only customers in sample_data have learnable preferences; those in odd_data buy at random.
    assert hits["model"] > hits["popularity"] * (1.5 if data is sample_data else 0.5)


def test_streaming_coresets_represent_all_pickups_in_each_area(spark, data):
    points_by_area = brute.group_points(data.points(PICKUPS, "area_id"))
    rows = collect_sorted_rows(streams.stream_coreset_by_area(spark, data.folder))
    assert [row[:2] for row in rows] == [
        (area, len(points)) for area, points in points_by_area.items()
    ]
    for area, n_points, center_ids, weights, cover_radius in rows:
        within_radius = (
            brute.distance_table(
                points_by_area[area],
                validate_and_get_centers(points_by_area[area], center_ids, 16),
            )
            <= cover_radius
        )
        assert min(weights) > 0 and sum(weights) == n_points
        assert brute.has_feasible_assignment(within_radius, weights)
        # Sixteen farthest-first centers form a feasible cover, so their radius is an upper bound on the optimum.
        assert (
            cover_radius
            <= 8
            * brute.nearest_center_distances(
                points_by_area[area], brute.farthest_first(points_by_area[area], 16)
            )[0]
        )


def test_streaming_kcenter_meets_approximation_bound(spark, data):
    points = data.points(MEASUREMENTS)
    [(n_points, center_ids)] = collect_sorted_rows(
        streams.stream_kcenter_outliers(spark, data.folder)
    )
    assert n_points == len(points)
    assert brute.objective(
        points, validate_and_get_centers(points, center_ids, 12), 50
    ) <= 24 * brute.objective_lower_bound(points, 12, 50)


def test_sliding_window_kcenter_meets_approximation_bound_over_last_30_days(
    spark, data
):
    points_by_day = brute.group_points(data.points(MEASUREMENTS, "seen_at::DATE"))
    window_points = sorted(
        point
        for day, points in points_by_day.items()
        if (max(points_by_day) - day).days < 30
        for point in points
    )
    [(window_end, n_points, center_ids)] = collect_sorted_rows(
        streams.stream_sliding_kcenter(spark, data.folder)
    )
    assert (window_end, n_points) == (max(points_by_day), len(window_points))
    assert brute.objective(
        window_points, validate_and_get_centers(window_points, center_ids, 12), 10
    ) <= 24 * brute.objective_lower_bound(window_points, 12, 10)
