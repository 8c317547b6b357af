-- uses: scope_rows
SELECT f.ext_id, n_feed, count(row_key) AS n_matches, coalesce(max(entity_rows) > 1, false) AS shares_entity,
       n_feed = 1 AND n_matches = 1 AND NOT shares_entity AS accepted,
       CASE WHEN accepted THEN min(s.entity_key) END AS entity_key
FROM (SELECT ext_id, count(*) AS n_feed FROM feed GROUP BY ext_id) f
LEFT JOIN scope_rows s ON lower(f.ext_id) = match_key
GROUP BY f.ext_id, n_feed
