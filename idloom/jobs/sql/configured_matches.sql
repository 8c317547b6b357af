-- The accepted spellings of every configured load.
-- uses: load_hits, configured_keys
WITH scopes AS (
    SELECT load_id, ext_id, entity_key, count(*) OVER (PARTITION BY load_id, entity_key) AS entity_rows
    FROM registry JOIN configured_keys ON namespace_key = source_key AND entity_type_key = type_key
)
SELECT h.load_id, h.ext_id, min(entity_key) AS entity_key
FROM load_hits h JOIN scopes s ON h.load_id = s.load_id AND lower(h.ext_id) = lower(s.ext_id)
GROUP BY ALL HAVING sum(entity_rows) = 1
