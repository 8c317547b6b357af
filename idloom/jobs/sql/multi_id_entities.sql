-- uses: scope_rows, match_ids
SELECT entity_key, count(*) AS n_rows, count(DISTINCT match_key) AS n_ids,
       (SELECT count(*) FROM match_ids m WHERE m.entity_key = s.entity_key) AS n_blocked
FROM scope_rows s WHERE entity_rows > 1
GROUP BY entity_key
