-- uses: standard_keys
SELECT unnest(['target', 'source', 'type', 'user']) AS role,
       unnest([target_key, source_key, type_key, loader_key]) AS key,
       unnest([(SELECT count(*) FROM registry WHERE namespace_key = target_key),
               (SELECT count(*) FROM registry WHERE namespace_key = source_key),
               (SELECT count(*) FROM registry WHERE entity_type_key = type_key),
               (SELECT count(*) FROM registry WHERE created_by = loader_key)]) AS n_rows
FROM standard_keys
