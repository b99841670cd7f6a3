"""Equivalent DuckDB queries for the corpus plans that can be fully expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)
),
boilerplate AS (
    SELECT content, true AS removed FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 5
),
rewritten AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (content) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, rewritten.text
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS first FROM worded WHERE len(words) > 0)
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other, a.size
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, size, count(*) - 1 AS n_links FROM links GROUP BY doc_id, size) USING (doc_id)
"""
