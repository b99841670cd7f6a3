"""DuckDB reference queries for the popularity plans."""

from farreach.plans.inputs_sql import PURCHASES

_MONTHLY_BUYERS = f"""(
    SELECT DISTINCT product_id, customer_id, date_trunc('month', invoice_ts)::DATE AS month_start
    FROM {PURCHASES} WHERE invoice_ts IS NOT NULL)"""

FILTER_PURCHASES = (
    f"SELECT transaction_id, product_id, customer_id, quantity FROM {PURCHASES}"
)

FILTER_COUNTRY = """
SELECT transaction_id, product_id, customer_id, quantity, country
FROM invoice_lines WHERE lower(country) = 'great_marlend'"""

PROJECT_PRODUCT_CUSTOMER = f"SELECT product_id, customer_id FROM {PURCHASES}"

COUNTRY_PURCHASES = (
    f"SELECT product_id, customer_id FROM {PURCHASES} WHERE lower(country) = 'ölvaria'"
)

INPUT_COUNTS = """
SELECT if(grouping(place) = 1, 'all', 'country') AS scope, coalesce(place, '') AS country, count(*) AS n_rows,
       count(*) FILTER (bought) AS n_purchases, count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_pairs
FROM (SELECT product_id, customer_id, coalesce(lower(country), '') AS place,
             quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AS bought
      FROM invoice_lines)
GROUP BY ROLLUP (place)"""

PRODUCT_CUSTOMER_PAIRS = f"SELECT DISTINCT product_id, customer_id FROM {PURCHASES}"

PRODUCT_POPULARITY = f"SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASES} GROUP BY ALL"

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INTEGER AS rank, product_id, popularity
FROM ({PRODUCT_POPULARITY}) QUALIFY rank <= 5"""

LIST_PRODUCTS = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS list_position, popularity FROM ({PRODUCT_POPULARITY})"""

TOP_PRODUCTS_DESCRIBED = f"""
WITH usual AS (
    SELECT product_id, trim(description, ' ') AS spelling FROM {PURCHASES} WHERE spelling != ''
    GROUP BY product_id, spelling
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, spelling) = 1)
SELECT product_id, rank() OVER (ORDER BY popularity DESC)::INTEGER AS rank, popularity, spelling AS description
FROM ({PRODUCT_POPULARITY}) LEFT JOIN usual USING (product_id) QUALIFY rank <= 100"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INTEGER AS rank,
       product_id, popularity
FROM (SELECT lower(country) AS country, product_id, count(DISTINCT customer_id) AS popularity
      FROM {PURCHASES} WHERE country != '' GROUP BY ALL)
QUALIFY rank <= 5"""

COUNTRY_POPULARITY = f"""
SELECT coalesce(lower(country), '') AS country, product_id, count(DISTINCT customer_id) AS popularity
FROM {PURCHASES} GROUP BY ALL"""

POPULARITY_COUNTRY_ROLLUP = f"""
SELECT product_id, country, here.popularity, overall.popularity AS overall_popularity,
       here.popularity / overall.popularity AS share
FROM ({COUNTRY_POPULARITY}) here JOIN ({PRODUCT_POPULARITY}) overall USING (product_id)"""

MONTHLY_TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT month_start, product_id, count(*) AS popularity,
           row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, product_id)::INTEGER AS rank
    FROM {_MONTHLY_BUYERS} GROUP BY month_start, product_id)
SELECT now.month_start, now.rank, now.product_id, now.popularity, earlier.rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier
  ON earlier.product_id = now.product_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.rank <= 10"""

ROLLING_POPULARITY = f"""
SELECT product_id, date_trunc('week', invoice_ts)::DATE + days AS as_of, count(DISTINCT customer_id) AS popularity
FROM {PURCHASES}, (VALUES (7), (14), (21), (28)) ahead(days) WHERE invoice_ts IS NOT NULL GROUP BY ALL"""

POPULARITY_GROWTH = f"""
SELECT *, (sum(new_buyers) OVER (PARTITION BY product_id ORDER BY month_start))::BIGINT AS popularity_to_date
FROM (SELECT product_id, month_start, count(*) AS buyers, count(*) FILTER (month_start = first_month) AS new_buyers
      FROM (SELECT *, min(month_start) OVER (PARTITION BY product_id, customer_id) AS first_month
            FROM {_MONTHLY_BUYERS})
      GROUP BY ALL)"""

PRODUCT_PAIR_POPULARITY = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT customer_id) AS popularity
FROM {PURCHASES} a JOIN {PURCHASES} b USING (transaction_id, customer_id)
WHERE a.product_id < b.product_id GROUP BY ALL HAVING popularity >= 3"""

POPULAR_UNBOUGHT_PRODUCTS = f"""
WITH pairs AS ({PRODUCT_CUSTOMER_PAIRS}),
ranking AS (SELECT *, row_number() OVER (ORDER BY popularity DESC, product_id) AS place FROM ({PRODUCT_POPULARITY})),
offers AS (
    SELECT * FROM (SELECT customer_id, count(*) AS owned FROM pairs GROUP BY ALL) JOIN ranking ON place <= owned + 5)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY place)::INTEGER AS rank, product_id, popularity
FROM offers ANTI JOIN pairs USING (customer_id, product_id) QUALIFY rank <= 5"""

GREEDY_PRODUCT_REACH = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({PRODUCT_CUSTOMER_PAIRS}),
chosen(step, products, new_customers, reached) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL
    (SELECT step + 1, list_append(products, product_id), count(*), reached + count(*)
     FROM (SELECT * FROM chosen, pairs
           QUALIFY NOT bool_or(list_contains(products, product_id)) OVER (PARTITION BY customer_id))
     WHERE step < 10 GROUP BY step, products, reached, product_id ORDER BY count(*) DESC, product_id LIMIT 1))
SELECT step, products[step] AS product_id, new_customers, reached FROM chosen WHERE step > 0"""

POPULARITY_RUNS_JOB = f"""
WITH runs AS (
    SELECT *, coalesce(n_partitions >= 1 AND top_h >= 0 AND country IS NOT NULL, false) AS valid FROM popularity_runs),
counts AS (
    SELECT run_id, top_h, product_id, count(DISTINCT customer_id) AS popularity
    FROM runs JOIN {PURCHASES} p ON valid AND lower(runs.country) IN ('all', lower(p.country)) GROUP BY ALL),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY if(top_h > 0, -popularity, 0), product_id) AS place
    FROM counts QUALIFY top_h = 0 OR place <= top_h)
SELECT run_id, coalesce(place, 0) AS list_position,
       CASE WHEN place IS NOT NULL THEN 'ok' WHEN valid THEN 'empty' ELSE 'invalid' END AS status,
       product_id, popularity
FROM runs LEFT JOIN listed USING (run_id)"""

POPULARITY_INCREMENTAL_JOB = f"""
SELECT product_id, count(*) AS popularity, min(gained_on) AS first_gain_on, max(gained_on) AS last_gain_on
FROM (SELECT product_id, customer_id, min(loaded_on) AS gained_on FROM {PURCHASES} GROUP BY ALL) GROUP BY ALL"""
