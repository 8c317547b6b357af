-- uses: load_gates
WITH running AS (
    SELECT * FROM configured_keys JOIN load_gates USING (load_id) WHERE outcome = 'ok'
    QUALIFY load_id = max(load_id) OVER (PARTITION BY target_key)
)
SELECT (SELECT max(row_key) FROM registry) + row_number() OVER (ORDER BY load_id, ext_id) AS row_key,
       load_id, ext_id, target_key AS namespace_key, entity_key, type_key AS entity_type_key, loader_key AS created_by
FROM configured_matches JOIN running USING (load_id)
