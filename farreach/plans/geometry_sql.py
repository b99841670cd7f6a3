"""DuckDB reference queries for the geometry plans."""

from farreach.plans.inputs_sql import (
    MEASUREMENTS,
    MEASUREMENTS_BY_PROFILE,
    PICKUPS,
    SITES,
    WEIGHTED_SETS,
    distance,
    center_plan_sql,
    valid_points_sql,
    within_radius_sql,
)


def _uncovered_pickups_sql(radius: float) -> str:
    return f"(SELECT p.* FROM {PICKUPS} p ANTI JOIN {center_plan_sql('depots_now', 2)} c ON {within_radius_sql('p', 'c', radius, 2)})"


WITH_UNIT_WEIGHTS = f"SELECT point_id, features, 1::BIGINT AS weight FROM {PICKUPS}"

DISTANCE_FROM_FIRST_POINT = f"""
SELECT set_id, point_id, {distance("p", "origin", 2)} AS distance
FROM {WEIGHTED_SETS} p
JOIN (SELECT set_id, arg_min(features, point_id) AS features FROM {WEIGHTED_SETS} GROUP BY ALL) origin USING (set_id)"""

BUCKETIZE_POINTS = f"""
SELECT point_id, ((point_id % 16 + 16) % 16)::INTEGER AS bucket, features, 1::BIGINT AS weight FROM {MEASUREMENTS}"""

MERGE_REPEATED_POINTS = f"""
SELECT min(point_id) AS point_id, arg_min(features, point_id) AS features, count(*) AS weight
FROM {PICKUPS} p GROUP BY p.features[1], p.features[2]"""

POINT_CENTER_DISTANCES = f"""
SELECT point_id, center_id, {distance("p", "c", 8)} AS distance FROM {MEASUREMENTS} p, {center_plan_sql("profiles_now", 8)} c"""

PAIRWISE_DISTANCES = f"""
SELECT set_id, a.point_id AS left_id, b.point_id AS right_id, {distance("a", "b", 2)} AS distance
FROM {valid_points_sql("weighted_points", 2)} a JOIN {valid_points_sql("weighted_points", 2)} b USING (set_id)
WHERE a.point_id <= b.point_id"""

ASSIGN_NEAREST_CENTER = (
    f"SELECT point_id, center_id, distance FROM {MEASUREMENTS_BY_PROFILE}"
)

ASSIGN_NEAREST_SITE = f"""
SELECT point_id, min(site_id) AS site_id, distance
FROM (SELECT point_id, p.features, min({distance("p", "s", 2)}) AS distance FROM {PICKUPS} p, {SITES} s GROUP BY ALL) p
JOIN {SITES} s ON {distance("p", "s", 2)} = distance GROUP BY ALL"""

RADIUS_JOIN = f"""
SELECT site_id, point_id, {distance("s", "p", 2)} AS distance
FROM {SITES} s JOIN {PICKUPS} p ON {within_radius_sql("s", "p", 0.00255, 2)}"""

RADIUS_SELF_JOIN = f"""
SELECT a.point_id AS left_id, b.point_id AS right_id, {distance("a", "b", 8)} AS distance
FROM {MEASUREMENTS} a JOIN {MEASUREMENTS} b ON {within_radius_sql("a", "b", 0.1, 8)} AND a.point_id < b.point_id"""

UNCOVERED_POINTS = f"SELECT point_id, area_id FROM {_uncovered_pickups_sql(0.33)}"

AREA_DIAMETER = f"""
SELECT area_id, count(*) FILTER (a.point_id = b.point_id) AS n_points, max({distance("a", "b", 2)}) AS diameter
FROM {PICKUPS} a JOIN {PICKUPS} b USING (area_id) GROUP BY ALL"""

INITIAL_RADIUS = f"""
WITH members AS (SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY point_id) AS place FROM {WEIGHTED_SETS})
SELECT set_id, coalesce(min(apart) FILTER (one < other AND other <= 4 + 10 + 1), 0) / 2 AS first_radius,
       min(apart) FILTER (apart > 0) / 2 AS fallback_radius
FROM (SELECT set_id, a.place AS one, b.place AS other, {distance("a", "b", 2)} AS apart
      FROM members a JOIN members b USING (set_id))
GROUP BY ALL"""

BALL_WEIGHTS = f"""
SELECT point_id, coalesce(held, 0) AS ball_weight FROM {PICKUPS} LEFT JOIN (
    SELECT a.point_id, count(*) AS held
    FROM {PICKUPS} a JOIN {_uncovered_pickups_sql(3 * 0.00105)} b ON {within_radius_sql("a", "b", 0.00105, 2)} GROUP BY ALL
) USING (point_id)"""

HEAVIEST_BALL = f"""
SELECT set_id, a.point_id, sum(b.weight)::BIGINT AS ball_weight
FROM {WEIGHTED_SETS} a JOIN {WEIGHTED_SETS} b USING (set_id) WHERE {distance("a", "b", 2)} <= 5
GROUP BY set_id, a.point_id HAVING ball_weight > 0
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY ball_weight DESC, a.point_id) = 1"""

ISOLATED_POINTS = f"""
SELECT a.point_id, a.area_id, (count(*) - 1)::INTEGER AS n_neighbors
FROM {PICKUPS} a JOIN {PICKUPS} b ON {within_radius_sql("a", "b", 0.01005, 2)} GROUP BY ALL HAVING n_neighbors < 3"""
