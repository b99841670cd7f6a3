"""Compare every plan that can be expressed in SQL against its DuckDB reference query."""

import pytest

from farreach.plans import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    geometry,
    geometry_sql,
    popularity,
    popularity_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support.column_types import assert_documented_types
from tests.support.data import TIGHT_LIMITS, override_limits
from tests.support.rows import assert_same_rows

SQL_BY_PLAN = {
    text.invoice_text_load: text_sql.INVOICE_TEXT_LOAD,
    text.invoice_text_rejects: text_sql.INVOICE_TEXT_REJECTS,
    text.point_text_load: text_sql.POINT_TEXT_LOAD,
    text.point_file_audit: text_sql.POINT_FILE_AUDIT,
    text.popularity_top_job: text_sql.POPULARITY_TOP_JOB,
    text.popularity_listing_job: text_sql.POPULARITY_LISTING_JOB,
    popularity.filter_purchases: popularity_sql.FILTER_PURCHASES,
    popularity.filter_country: popularity_sql.FILTER_COUNTRY,
    popularity.project_product_customer: popularity_sql.PROJECT_PRODUCT_CUSTOMER,
    popularity.country_purchases: popularity_sql.COUNTRY_PURCHASES,
    popularity.input_counts: popularity_sql.INPUT_COUNTS,
    popularity.product_customer_pairs: popularity_sql.PRODUCT_CUSTOMER_PAIRS,
    popularity.product_popularity: popularity_sql.PRODUCT_POPULARITY,
    popularity.product_popularity_two_phase: popularity_sql.PRODUCT_POPULARITY,
    popularity.top_products: popularity_sql.TOP_PRODUCTS,
    popularity.list_products: popularity_sql.LIST_PRODUCTS,
    popularity.top_products_described: popularity_sql.TOP_PRODUCTS_DESCRIBED,
    popularity.top_products_by_country: popularity_sql.TOP_PRODUCTS_BY_COUNTRY,
    popularity.popularity_country_rollup: popularity_sql.POPULARITY_COUNTRY_ROLLUP,
    popularity.monthly_top_products: popularity_sql.MONTHLY_TOP_PRODUCTS,
    popularity.rolling_popularity: popularity_sql.ROLLING_POPULARITY,
    popularity.popularity_growth: popularity_sql.POPULARITY_GROWTH,
    popularity.product_pair_popularity: popularity_sql.PRODUCT_PAIR_POPULARITY,
    popularity.popular_unbought_products: popularity_sql.POPULAR_UNBOUGHT_PRODUCTS,
    popularity.greedy_product_reach: popularity_sql.GREEDY_PRODUCT_REACH,
    popularity.popularity_runs_job: popularity_sql.POPULARITY_RUNS_JOB,
    popularity.popularity_incremental_job: popularity_sql.POPULARITY_INCREMENTAL_JOB,
    geometry.with_unit_weights: geometry_sql.WITH_UNIT_WEIGHTS,
    geometry.distance_from_first_point: geometry_sql.DISTANCE_FROM_FIRST_POINT,
    geometry.bucketize_points: geometry_sql.BUCKETIZE_POINTS,
    geometry.merge_repeated_points: geometry_sql.MERGE_REPEATED_POINTS,
    geometry.point_center_distances: geometry_sql.POINT_CENTER_DISTANCES,
    geometry.pairwise_distances: geometry_sql.PAIRWISE_DISTANCES,
    geometry.assign_nearest_center: geometry_sql.ASSIGN_NEAREST_CENTER,
    geometry.assign_nearest_site: geometry_sql.ASSIGN_NEAREST_SITE,
    geometry.radius_join: geometry_sql.RADIUS_JOIN,
    geometry.radius_self_join: geometry_sql.RADIUS_SELF_JOIN,
    geometry.uncovered_points: geometry_sql.UNCOVERED_POINTS,
    geometry.area_diameter: geometry_sql.AREA_DIAMETER,
    geometry.initial_radius: geometry_sql.INITIAL_RADIUS,
    geometry.ball_weights: geometry_sql.BALL_WEIGHTS,
    geometry.heaviest_ball: geometry_sql.HEAVIEST_BALL,
    geometry.isolated_points: geometry_sql.ISOLATED_POINTS,
    evaluation.center_weights: evaluation_sql.CENTER_WEIGHTS,
    evaluation.uncovered_weight: evaluation_sql.UNCOVERED_WEIGHT,
    evaluation.farthest_point: evaluation_sql.FARTHEST_POINT,
    evaluation.top_outliers: evaluation_sql.TOP_OUTLIERS,
    evaluation.kcenter_objective: evaluation_sql.KCENTER_OBJECTIVE,
    evaluation.kcenter_objective_drop_ties: evaluation_sql.KCENTER_OBJECTIVE_DROP_TIES,
    evaluation.objective_by_outlier_budget: evaluation_sql.OBJECTIVE_BY_OUTLIER_BUDGET,
    evaluation.weighted_objective: evaluation_sql.WEIGHTED_OBJECTIVE,
    evaluation.cluster_profiles: evaluation_sql.CLUSTER_PROFILES,
    evaluation.plan_reassignment: evaluation_sql.PLAN_REASSIGNMENT,
    evaluation.center_removal_impact: evaluation_sql.CENTER_REMOVAL_IMPACT,
    evaluation.extend_center_plan: evaluation_sql.EXTEND_CENTER_PLAN,
    clustering.farthest_first: clustering_sql.FARTHEST_FIRST,
    clustering.farthest_first_by_area: clustering_sql.FARTHEST_FIRST_BY_AREA,
    clustering.weighted_coreset: clustering_sql.WEIGHTED_CORESET,
    clustering.greedy_cover: clustering_sql.GREEDY_COVER,
    clustering.coreset_monthly_merge: clustering_sql.CORESET_MONTHLY_MERGE,
    streams.stream_popularity_top_job: streams_sql.LIVE_TOP_PRODUCTS,
    streams.stream_new_buyers: popularity_sql.PRODUCT_CUSTOMER_PAIRS,
    streams.stream_country_popularity: popularity_sql.COUNTRY_POPULARITY,
    streams.stream_daily_popularity: streams_sql.DAILY_POPULARITY,
    streams.stream_center_load: streams_sql.CENTER_LOAD,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_kcenter_objective: streams_sql.WEEKLY_OBJECTIVE,
}


def assert_matches_sql(spark, data, plan):
    actual = plan(spark, data.folder)
    expected = data.duckdb.sql(SQL_BY_PLAN[plan])
    assert actual.columns == expected.columns
    assert_documented_types(actual)
    assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data, plan):
    assert_matches_sql(spark, data, plan)


@pytest.mark.parametrize(
    "plan",
    [
        popularity.product_pair_popularity,
        popularity.popularity_incremental_job,
        geometry.assign_nearest_site,
        evaluation.kcenter_objective,
        evaluation.center_removal_impact,
        clustering.greedy_cover,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_matches_reference_sql_on_large_data_code_paths(spark, odd_data, plan):
    with override_limits(spark, **TIGHT_LIMITS):
        assert_matches_sql(spark, odd_data, plan)
