-- uses: scope_rows
SELECT feed.ext_id, entity_key, count(*) AS n_pairs
FROM feed JOIN scope_rows ON lower(feed.ext_id) = match_key
GROUP BY ALL
