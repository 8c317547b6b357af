-- uses: feed_outcomes
WITH one_to_one AS (
    SELECT * FROM (SELECT DISTINCT match_key, entity_key FROM scope_rows WHERE is_preferred = 1)
    QUALIFY count(*) OVER (PARTITION BY match_key) = 1 AND count(*) OVER (PARTITION BY entity_key) = 1
)
SELECT ext_id, f.entity_key AS strict_entity_key, r.entity_key AS relaxed_entity_key
FROM feed_outcomes f LEFT JOIN one_to_one r ON lower(ext_id) = match_key
WHERE f.entity_key IS DISTINCT FROM r.entity_key
