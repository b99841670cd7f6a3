"""DuckDB reference queries for the evaluation plans."""

from farreach.plans.inputs_sql import (
    MEASUREMENTS,
    MEASUREMENTS_BY_PROFILE,
    PICKUPS,
    PICKUPS_BY_DEPOT,
    SITES,
    WEIGHTED_SETS,
    assigned,
    distance,
    center_plan_sql,
    valid_points_sql,
)

_RANKED_MEASUREMENTS = f"""(
    SELECT *, row_number() OVER (ORDER BY distance DESC, point_id)::INTEGER AS rank FROM {MEASUREMENTS_BY_PROFILE})"""
_NEXT_DEPOTS = center_plan_sql("depots_next", 2)
_PICKUP_OUTLIERS = f"(SELECT count(*) // 200 FROM {PICKUPS})"

CENTER_WEIGHTS = f"""
SELECT center_id, count(point_id) AS weight
FROM {center_plan_sql("depots_now", 2)} LEFT JOIN {PICKUPS_BY_DEPOT} USING (center_id) GROUP BY ALL"""

UNCOVERED_WEIGHT = f"""
WITH guesses AS (SELECT guess::INTEGER AS guess, 10 * pow(2, guess - 1) AS radius FROM range(1, 9) ladder(guess)),
served AS (
    SELECT weight, (SELECT min({distance("p", "c", 2)}) FROM {center_plan_sql("hubs_now", 2)} c) AS apart FROM {WEIGHTED_SETS} p)
SELECT guess, radius, count(weight) AS n_uncovered, coalesce(sum(weight), 0)::BIGINT AS uncovered_weight,
       uncovered_weight <= 1000 AS feasible
FROM guesses LEFT JOIN served ON apart IS NULL OR apart > 3 * radius GROUP BY guess, radius"""

FARTHEST_POINT = f"""
SELECT area_id, point_id, min({distance("p", "s", 2)}) AS distance
FROM {PICKUPS} p JOIN {SITES} s USING (area_id) GROUP BY area_id, point_id
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY distance DESC, point_id) = 1"""

TOP_OUTLIERS = f"SELECT rank, point_id, center_id, distance FROM {_RANKED_MEASUREMENTS} WHERE rank <= 50"

KCENTER_OBJECTIVE = f"""
WITH centers AS {valid_points_sql("center_plans", 8)},
scores AS (
    SELECT plan_name, min({distance("p", "c", 8)}) AS objective FROM {MEASUREMENTS} p, centers c
    GROUP BY plan_name, point_id QUALIFY row_number() OVER (PARTITION BY plan_name ORDER BY objective DESC) = 50 + 1)
SELECT plan_name, count(*)::INTEGER AS n_centers, objective
FROM centers LEFT JOIN scores USING (plan_name) GROUP BY ALL"""

KCENTER_OBJECTIVE_DROP_TIES = f"""
SELECT area_id, count(*) FILTER (place <= 5) AS n_dropped, max(distance) FILTER (place > 5) AS objective
FROM (SELECT *, rank() OVER (PARTITION BY area_id ORDER BY distance DESC) AS place FROM {PICKUPS_BY_DEPOT})
WHERE area_id IS NOT NULL GROUP BY ALL"""

OBJECTIVE_BY_OUTLIER_BUDGET = f"""
SELECT z, distance AS objective
FROM unnest([0, 1, 2, 5, 10, 20, 50, 100, 1000, 10000, 100000, 1000000]) budgets(z)
LEFT JOIN {_RANKED_MEASUREMENTS} ON rank = z + 1"""

WEIGHTED_OBJECTIVE = f"""
WITH beyond_budget AS (
    SELECT set_id, distance FROM {assigned(WEIGHTED_SETS, center_plan_sql("hubs_now", 2), 2)}
    QUALIFY sum(weight) OVER (PARTITION BY set_id ORDER BY distance DESC) > 10)
SELECT set_id, sum(weight)::BIGINT AS total_weight, objective
FROM {WEIGHTED_SETS}
LEFT JOIN (SELECT set_id, max(distance) AS objective FROM beyond_budget GROUP BY ALL) USING (set_id)
GROUP BY ALL"""

CLUSTER_PROFILES = f"""
SELECT center_id, count(*) FILTER (rank > 50) AS n_members, count(*) FILTER (rank <= 50) AS n_outliers,
       max(distance) FILTER (rank > 50) AS radius, avg(distance) FILTER (rank > 50) AS mean_distance,
       list_sort(list(distance) FILTER (rank > 50))[(n_members + 1) // 2] AS median_distance
FROM {center_plan_sql("profiles_now", 8)} LEFT JOIN {_RANKED_MEASUREMENTS} USING (center_id) GROUP BY center_id"""

PLAN_REASSIGNMENT = f"""
WITH before AS MATERIALIZED (
    SELECT point_id, features, center_id AS old_center_id, distance AS old_distance FROM {PICKUPS_BY_DEPOT})
SELECT old_center_id, center_id AS new_center_id, count(*) AS n_points,
       count(*) FILTER (distance < old_distance) AS n_closer,
       avg(old_distance) AS mean_old_distance, avg(distance) AS mean_new_distance
FROM {assigned("before", _NEXT_DEPOTS, 2)} GROUP BY ALL"""

CENTER_REMOVAL_IMPACT = f"""
WITH remaining AS (
    SELECT lost.center_id, p.center_id = lost.center_id AS moved, p.distance AS was, point_id,
           min({distance("p", "c", 2)}) AS now
    FROM {assigned(PICKUPS, _NEXT_DEPOTS, 2)} p, {_NEXT_DEPOTS} lost, {_NEXT_DEPOTS} c
    WHERE c.center_id != lost.center_id GROUP BY ALL)
SELECT center_id, count(*) FILTER (moved) AS n_moved, coalesce(sum(now - was), 0) AS added_distance,
       max(now) FILTER (place > {_PICKUP_OUTLIERS}) AS objective_without
FROM (SELECT center_id FROM {_NEXT_DEPOTS} QUALIFY count(*) OVER () > 1)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY center_id ORDER BY now DESC) AS place FROM remaining)
USING (center_id) GROUP BY center_id"""

EXTEND_CENTER_PLAN = f"""
WITH RECURSIVE served(step, point_id, features, distance) AS (
    SELECT 1, point_id, features, distance FROM {PICKUPS_BY_DEPOT}
    UNION ALL
    SELECT p.step + 1, p.point_id, p.features, least(p.distance, {distance("p", "added", 2)})
    FROM served p,
         (SELECT * FROM served
          QUALIFY row_number() OVER (ORDER BY distance DESC, point_id) = {_PICKUP_OUTLIERS} + 1) added
    WHERE p.step < 5)
SELECT step, point_id, distance AS objective_before FROM served
QUALIFY row_number() OVER (PARTITION BY step ORDER BY distance DESC, point_id) = {_PICKUP_OUTLIERS} + 1
    AND distance > 0"""
