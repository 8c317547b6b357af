-- uses: feed_outcomes
WITH rivals AS (
    SELECT a.row_key, b.row_key AS rival FROM scope_rows a JOIN scope_rows b USING (match_key)
    UNION
    SELECT a.row_key, b.row_key FROM scope_rows a JOIN scope_rows b USING (entity_key)
), blocked AS (
    SELECT row_key, min(rival) AS blocking_key FROM rivals WHERE rival <> row_key GROUP BY row_key HAVING count(*) = 1
)
SELECT f.ext_id, s.entity_key, blocking_key
FROM feed_outcomes f JOIN scope_rows s ON lower(f.ext_id) = match_key JOIN blocked USING (row_key)
WHERE n_feed = 1
