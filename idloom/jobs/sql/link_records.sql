-- uses: accepted_matches
SELECT top_key + row_number() OVER (ORDER BY ext_id) AS row_key, ext_id,
       regexp_replace(ext_id, '[0-9]+$', '') AS id_prefix,
       TRY_CAST(regexp_extract(ext_id, '[0-9]+$') AS BIGINT) AS id_number,
       target_key AS namespace_key, entity_key, type_key AS entity_type_key, 1 AS is_private, 1 AS is_preferred,
       loader_key AS created_by, loader_key AS modified_by,
       DATE '2024-01-31' AS created_on, DATE '2024-01-31' AS modified_on
FROM accepted_matches, standard_keys
