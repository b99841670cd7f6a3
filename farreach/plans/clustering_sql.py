"""DuckDB reference queries for the traversal and fixed-radius plans."""

from farreach.plans.inputs_sql import MEASUREMENTS, PICKUPS, distance, within_radius_sql


def _farthest_first(
    points: str, group_expr: str, size: int, dimension: int, weight_expr: str = "1"
) -> str:
    """Build a farthest-first traversal subquery that returns weighted centers for each group.

    Groups are defined by ``group_expr``, returned as ``part``. Each recursive step selects one center per group.
    """
    return f"""(
        WITH RECURSIVE points AS MATERIALIZED (
            SELECT {group_expr} AS part, point_id, features, {weight_expr} AS share FROM {points} WHERE {group_expr} IS NOT NULL),
        walk(part, pick, point_id, features, gap) AS (
            SELECT part, 0, point_id, features, 'infinity'::DOUBLE FROM points
            UNION ALL
            SELECT part, p.pick + 1, p.point_id, p.features, least(p.gap, {distance("p", "stop", dimension)})
            FROM walk p JOIN (
                SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY part ORDER BY gap DESC, point_id) = 1
            ) stop USING (part)
            WHERE p.pick + 1 < {size}),
        picks AS (
            SELECT * FROM walk WHERE gap > 0
            QUALIFY row_number() OVER (PARTITION BY part, pick ORDER BY gap DESC, point_id) = 1),
        nearest AS (
            SELECT c.*, share, {distance("p", "c", dimension)} AS apart FROM points p JOIN picks c USING (part)
            QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY apart, pick) = 1)
        SELECT part, pick, point_id, features, gap, sum(share)::BIGINT AS weight, max(apart) AS reach
        FROM nearest GROUP BY ALL)"""


FARTHEST_FIRST = f"""
SELECT pick AS center_id, point_id, if(pick > 0, gap, NULL) AS gap FROM {_farthest_first(MEASUREMENTS, "0", 32, 8)}"""

FARTHEST_FIRST_BY_AREA = f"""
SELECT part AS area_id, pick AS center_id, point_id, weight FROM {_farthest_first(PICKUPS, "area_id", 8, 2)}"""

WEIGHTED_CORESET = f"""
SELECT part::INTEGER AS bucket, pick, point_id, features, weight, reach
FROM {_farthest_first(MEASUREMENTS, "(point_id % 16 + 16) % 16", 10 + 50 + 1, 8)}"""

_MONTHLY_CORESETS = _farthest_first(MEASUREMENTS, "date_trunc('month', seen_at)", 61, 8)

CORESET_MONTHLY_MERGE = f"SELECT pick, point_id, weight FROM {_farthest_first(_MONTHLY_CORESETS, '0', 61, 8, 'weight')}"

GREEDY_COVER = f"""
WITH RECURSIVE balls AS MATERIALIZED (
    SELECT a.point_id AS candidate, b.point_id FROM {PICKUPS} a JOIN {PICKUPS} b ON {within_radius_sql("a", "b", 0.00105, 2)}),
cover(center_id, center, ball_weight, point_id, features, covered) AS (
    SELECT -1, 0::BIGINT, 0::BIGINT, point_id, features, false FROM {PICKUPS}
    UNION ALL
    SELECT center_id + 1, candidate, held, p.point_id, p.features, {within_radius_sql("c", "p", 3 * 0.00105, 2)}
    FROM cover p,
         (SELECT candidate, count(*) AS held FROM cover JOIN balls USING (point_id) WHERE NOT covered
          GROUP BY ALL ORDER BY held DESC, candidate LIMIT 1) heaviest
    JOIN {PICKUPS} c ON c.point_id = candidate
    WHERE NOT covered AND center_id + 1 < 10)
SELECT center_id, center AS point_id, ball_weight, count(*) FILTER (covered) AS newly_covered,
       count(*) FILTER (NOT covered) AS uncovered_after
FROM cover WHERE center_id >= 0 GROUP BY center_id, center, ball_weight"""
