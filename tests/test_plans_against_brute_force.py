"""Compare exact plans that cannot be expressed in SQL against brute-force reference implementations."""

from collections import Counter

import numpy as np

from farreach.plans import clustering, geometry, popularity, text
from farreach.plans.inputs_sql import (
    MEASUREMENTS,
    PICKUPS,
    POINT_LINES,
    PURCHASES,
    SITES,
    WEIGHTED_SETS,
    center_plan_sql,
)
from farreach.plans.popularity_sql import PRODUCT_CUSTOMER_PAIRS
from tests.support import brute
from tests.support.rows import assert_same_rows, collect_sorted_rows

FILE_POINTS_SQL = f"(SELECT * FROM {POINT_LINES} WHERE good AND len(features) = 3)"


def build_summary_row(points, solution, objective):
    return (
        len(points),
        len(solution.centers),
        solution.first_radius,
        solution.final_radius,
        solution.guesses,
        objective,
    )


def test_kcenter_per_file_matches_brute_force(spark, data):
    expected = []
    for name, points in brute.group_points(
        data.points(FILE_POINTS_SQL, "file_name", key="line_id")
    ).items():
        solution = brute.solve(points, k=3, z=3, alpha=0)
        distances = brute.nearest_center_distances(points, solution.centers)
        expected.append(
            (
                name,
                *build_summary_row(
                    points,
                    solution,
                    max(set(distances) - set(distances[:3]), default=None),
                ),
            )
        )
    assert_same_rows(text.kcenter_per_file_job(spark, data.folder), expected)


def test_kcenter_infers_dimension_per_input(spark, data):
    finite_predicate = "len(features) > 0 AND len(list_filter(features, lambda value: isfinite(value))) = len(features)"
    sql_by_source = {
        "point_text": f"""(
            SELECT line_id AS point_id, file_name AS name, if(good, features, NULL) AS features FROM {POINT_LINES})""",
        "weighted_points": f"""(
            SELECT point_id, set_id AS name, if({finite_predicate}, features, NULL) AS features FROM weighted_points)""",
    }
    expected = []
    for source, sql in sql_by_source.items():
        for name, rows in brute.group_points(data.points(sql, "name")).items():
            for dimension, n_points in Counter(
                len(row.features) for row in rows if row.features
            ).most_common(1):
                points = [row for row in rows if len(row.features or ()) == dimension]
                solution = brute.solve(points, k=3, z=3, alpha=0)
                distances = brute.nearest_center_distances(points, solution.centers)
                objective = max(set(distances) - set(distances[:3]), default=None)
                sizes = dimension, 3, 3, n_points, len(rows) - n_points
                expected.append(
                    (source, str(name), *sizes, solution.final_radius, objective)
                )
    assert_same_rows(text.kcenter_own_dimension_job(spark, data.folder), expected)


def test_kcenter_all_files_matches_brute_force(spark, data):
    points = data.points(FILE_POINTS_SQL, key="line_id")
    solution = brute.solve_over_coresets(points, k=6, z=50, n_buckets=16)
    expected = build_summary_row(
        points, solution, brute.objective(points, solution.centers, 50)
    )
    assert_same_rows(text.kcenter_all_files_job(spark, data.folder), [expected])


def test_kcenter_by_weighted_set_matches_brute_force(spark, data):
    expected = []
    for set_id, points in brute.group_points(
        data.points(WEIGHTED_SETS, "set_id", "weight")
    ).items():
        centers, _, *search_stats = brute.solve(points, k=4, z=10, alpha=2)
        expected += [
            (set_id, index, center.id, *search_stats)
            for index, center in enumerate(centers)
        ]
    assert_same_rows(clustering.kcenter_outliers_by_set(spark, data.folder), expected)


def test_site_hubs_by_area_match_brute_force(spark, data):
    expected = []
    for area, points in brute.group_points(
        data.points(SITES, "area_id", key="site_id")
    ).items():
        centers, *search_stats = brute.solve(points, k=3, z=2, alpha=0)
        expected += [
            (area, index, center.id, center.weight, *search_stats)
            for index, center in enumerate(centers)
        ]
    assert_same_rows(clustering.site_hubs_by_area(spark, data.folder), expected)


def test_kcenter_centers_and_summary_match_brute_force(spark, data):
    points = data.points(MEASUREMENTS)
    solution = brute.solve_over_coresets(points, k=10, z=50, n_buckets=16)
    centers = [
        (index, center.id, center.features, center.weight)
        for index, center in enumerate(solution.centers)
    ]
    assert_same_rows(clustering.kcenter_outliers(spark, data.folder), centers)
    summary = build_summary_row(
        points, solution, brute.objective(points, solution.centers, 50)
    )
    assert_same_rows(
        clustering.kcenter_summary(spark, data.folder), [(10, 50, 16, *summary)]
    )


def test_kcenter_by_area_matches_brute_force(spark, data):
    expected = []
    for area, points in brute.group_points(data.points(PICKUPS, "area_id")).items():
        solution = brute.solve_over_coresets(points, k=4, z=20, n_buckets=8)
        metrics = (solution.final_radius, brute.objective(points, solution.centers, 20))
        expected += [
            (area, index, center.id, *metrics)
            for index, center in enumerate(solution.centers)
        ]
    assert_same_rows(clustering.kcenter_outliers_by_area(spark, data.folder), expected)


def test_valid_kcenter_runs_match_brute_force(spark, data):
    points, expected = data.points(MEASUREMENTS), []
    for run_id, k, z, n_buckets in data.rows(
        "FROM cluster_runs WHERE k >= 1 AND z >= 0 AND n_buckets >= 1"
    ):
        centers, _, final_radius, n_guesses, _ = brute.solve_over_coresets(
            points, k, z, n_buckets
        )
        expected.append(
            (
                run_id,
                len(centers),
                final_radius,
                n_guesses,
                brute.objective(points, centers, z),
            )
        )
    assert_same_rows(clustering.kcenter_runs_job(spark, data.folder), expected)


def test_kcenter_labels_match_brute_force(spark, data):
    points = data.points(MEASUREMENTS)
    centers = brute.solve_over_coresets(points, k=12, z=50, n_buckets=16).centers
    expected = [
        (point_id, index, centers[index].id, *rest)
        for point_id, index, *rest in brute.labels(points, centers, 50)
    ]
    assert_same_rows(clustering.kcenter_label_job(spark, data.folder), expected)


def test_products_are_ranked_within_segments(spark, data):
    customers = data.points(f"""(SELECT customer_id AS point_id,
                    [count(DISTINCT product_id), count(DISTINCT transaction_id)]::DOUBLE[] AS features
             FROM {PURCHASES} GROUP BY ALL)""")
    centers = brute.solve_over_coresets(customers, k=6, z=20, n_buckets=8).centers
    segment_by_customer = {
        customer: index
        for customer, index, _, is_outlier in brute.labels(customers, centers, 20)
        if not is_outlier
    }
    pairs = data.rows(PRODUCT_CUSTOMER_PAIRS)
    expected = []
    for segment in set(segment_by_customer.values()):
        buyer_counts = Counter(
            product
            for product, customer in pairs
            if segment_by_customer.get(customer) == segment
        )
        top_products = sorted(
            buyer_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:5]
        expected += [
            (segment, rank, *entry) for rank, entry in enumerate(top_products, start=1)
        ]
    assert_same_rows(popularity.segment_top_products(spark, data.folder), expected)


def test_purchase_buckets_are_balanced_preserve_rows_and_colocate_pairs(spark, data):
    buckets, purchase_counts, pair_counts = zip(
        *collect_sorted_rows(popularity.purchase_buckets(spark, data.folder))
    )
    assert buckets == tuple(range(16))
    expected_totals = data.rows(
        f"SELECT count(*), count(DISTINCT (product_id, customer_id)) FROM {PURCHASES}"
    )
    assert [(sum(purchase_counts), sum(pair_counts))] == expected_totals
    assert (
        max(abs(count - np.mean(pair_counts)) for count in pair_counts)
        <= 4 * np.mean(pair_counts) ** 0.5
    )


def test_connected_components_match_brute_force(spark, data):
    assert_same_rows(
        geometry.radius_components(spark, data.folder),
        brute.find_connected_components(data.points(PICKUPS), 0.00105),
    )


def test_trimmed_kmeans_excludes_outliers_from_centroids(spark, data):
    points, centers = data.points(MEASUREMENTS), data.points(
        center_plan_sql("profiles_draft_5", 8), key="center_id"
    )
    features_by_id = {point.id: point.features for point in points}
    for _ in range(10):
        clusters = [[] for _ in centers]
        for point_id, index, _, is_outlier in brute.labels(points, centers, 50):
            clusters[index] += [] if is_outlier else [features_by_id[point_id]]
        centers = [
            center._replace(
                features=np.mean(members, axis=0) if members else center.features,
                weight=len(members),
            )
            for center, members in zip(centers, clusters)
        ]
    expected = [
        (center.id, *entry, center.weight)
        for center in centers
        for entry in enumerate(center.features)
    ]
    assert_same_rows(clustering.trimmed_kmeans(spark, data.folder), expected)
