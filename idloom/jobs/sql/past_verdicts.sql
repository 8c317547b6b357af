-- The verdict on each archived run's spellings against the scope rows that existed by then.
-- uses: run_spellings, scope_rows
WITH run_scopes AS (
    SELECT run_date, match_key, entity_key, count(*) OVER (PARTITION BY run_date, entity_key) AS rows_then
    FROM (SELECT DISTINCT run_date FROM feed_archive) JOIN scope_rows ON created_on IS NULL OR created_on <= run_date
)
SELECT f.run_date, ext_id, n_feed, count(match_key) AS n_matches, coalesce(max(rows_then) > 1, false) AS shared,
       n_feed * n_matches = 1 AND NOT shared AS accepted, min(entity_key) AS entity_key
FROM run_spellings f LEFT JOIN run_scopes s ON f.run_date = s.run_date AND lower(ext_id) = match_key
GROUP BY f.run_date, ext_id, n_feed
