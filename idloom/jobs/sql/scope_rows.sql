-- The rows that feeds are matched against, each with the number of such rows on its entity.
-- uses: standard_keys
SELECT registry.*, lower(ext_id) AS match_key, count(*) OVER (PARTITION BY entity_key) AS entity_rows
FROM registry JOIN standard_keys ON namespace_key = source_key AND entity_type_key = type_key
