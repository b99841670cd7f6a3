"""DuckDB reference queries for the text plans."""

from farreach.plans.inputs_sql import INVOICE_FIELDS, LOGGED_PURCHASES, POINT_LINES

INVOICE_TEXT_LOAD = rf"""
SELECT line_id, field[1] AS transaction_id, field[2] AS product_id, field[3] AS description, quantity,
       CASE WHEN strftime(try_cast(field[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[5]
                 AND length(field[5]) = 19 AND field[5] >= '0001'
            THEN try_cast(field[5] AS TIMESTAMP) END AS invoice_ts,
       CASE WHEN regexp_full_match(field[6], '-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?')
            THEN field[6]::DECIMAL(12, 2) END AS unit_price,
       customer_id, nullif(field[8], '') AS country
FROM {INVOICE_FIELDS} WHERE quantity IS NOT NULL AND customer_id IS NOT NULL"""

INVOICE_TEXT_REJECTS = f"""
SELECT line_id, file_name, line,
       CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(field) < 7 THEN 'too_few_fields'
            WHEN quantity IS NULL THEN 'bad_quantity' ELSE 'bad_customer' END AS reason
FROM {INVOICE_FIELDS} WHERE quantity IS NULL OR customer_id IS NULL"""

POINT_TEXT_LOAD = f"""
SELECT line_id, file_name, row_number() OVER (ORDER BY line_id) - 1 AS point_id, features,
       len(features)::INTEGER AS dimension, 1::BIGINT AS weight
FROM {POINT_LINES} WHERE good"""

POINT_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad, dimension::INTEGER AS dimension,
       count(*) FILTER (good AND len(features) != dimension) AS n_ragged,
       count(DISTINCT list_transform(features, lambda x: x + 0.0)) FILTER (good AND len(features) = dimension)
           AS n_distinct,
       n_bad = 0 AND n_ragged = 0 AS is_clean
FROM (SELECT *, arg_min(len(features), line_id) FILTER (good) OVER (PARTITION BY file_name) AS dimension
      FROM {POINT_LINES})
GROUP BY file_name, dimension"""

POPULARITY_TOP_JOB = f"""
WITH counts AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {LOGGED_PURCHASES} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INTEGER AS rank, product_id, popularity,
       (SELECT count(*) FROM invoice_text) AS n_lines, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM counts QUALIFY rank <= 5"""

POPULARITY_LISTING_JOB = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS list_position, count(DISTINCT customer_id) AS popularity
FROM {LOGGED_PURCHASES} WHERE country = 'great_marlend' GROUP BY product_id"""
