-- uses: scope_rows
WITH pieces AS (
    SELECT piece AS ext_id, count(*) FILTER (piece <> line) AS n_hidden, count(*) AS n_feed
    FROM (SELECT ext_id AS line, unnest(regexp_split_to_array(ext_id, '[;,|]')) AS piece FROM feed)
    WHERE piece <> '' GROUP BY piece
)
SELECT p.ext_id, n_hidden, n_feed, count(row_key) AS n_matches,
       n_feed * coalesce(sum(entity_rows), 0) = 1 AS accepted,
       CASE WHEN accepted THEN min(s.entity_key) END AS entity_key
FROM pieces p LEFT JOIN scope_rows s ON lower(p.ext_id) = match_key
WHERE n_hidden > 0
GROUP BY p.ext_id, n_hidden, n_feed
