SELECT row_key, first(row_key) OVER (PARTITION BY lower(ext_id), namespace_key, entity_type_key, entity_key
                                     ORDER BY is_preferred IS DISTINCT FROM 1, row_key) AS kept_key
FROM registry
QUALIFY row_key <> kept_key
