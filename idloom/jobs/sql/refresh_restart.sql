-- uses: refresh_namespace
SELECT row_key, ext_id, namespace_key, entity_key, entity_type_key FROM refresh_namespace
