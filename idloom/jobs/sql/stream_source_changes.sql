-- uses: stream_bulk_upsert, standard_keys
WITH final_scope AS (
    SELECT row_key, entity_key, lower(ext_id) AS match_key
    FROM stream_bulk_upsert JOIN standard_keys ON namespace_key = source_key AND entity_type_key = type_key
    QUALIFY count(*) OVER (PARTITION BY entity_key) = 1 AND count(*) OVER (PARTITION BY lower(ext_id)) = 1
)
SELECT ext_id, entity_key, row_key AS source_key
FROM (SELECT ext_id FROM feed GROUP BY ext_id HAVING count(*) = 1) JOIN final_scope ON lower(ext_id) = match_key
