"""DuckDB reference queries for the final results of the exact streaming plans."""

from farreach.plans.inputs_sql import (
    LOGGED_PURCHASES,
    MEASUREMENTS,
    MEASUREMENTS_BY_PROFILE,
    PICKUPS_BY_DEPOT,
    PURCHASES,
)

LIVE_TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INTEGER AS rank, product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM {LOGGED_PURCHASES} WHERE country = 'ölvaria' GROUP BY ALL)
QUALIFY rank <= 10"""

DAILY_POPULARITY = f"""
SELECT invoice_ts::DATE AS invoice_date, product_id, count(DISTINCT customer_id) AS popularity
FROM {PURCHASES} WHERE loaded_on - invoice_ts::DATE <= 7 GROUP BY ALL"""

CENTER_LOAD = f"""
SELECT center_id, seen_at::DATE AS seen_date, count(*) AS weight, max(distance) AS radius
FROM {PICKUPS_BY_DEPOT} WHERE seen_at IS NOT NULL GROUP BY ALL"""

OUTLIER_ALERTS = f"SELECT point_id, seen_at, center_id, distance FROM {MEASUREMENTS_BY_PROFILE} WHERE distance > 25"

WEEKLY_OBJECTIVE = f"""
SELECT date_trunc('week', p.seen_at)::DATE AS week_start, count(*) AS n_points,
       list_reverse_sort(list(distance))[10 + 1] AS objective
FROM {MEASUREMENTS} p LEFT JOIN {MEASUREMENTS_BY_PROFILE} USING (point_id) WHERE p.seen_at IS NOT NULL GROUP BY ALL"""
