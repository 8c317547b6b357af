-- uses: scope_rows
SELECT row_key, ext_id, entity_key FROM scope_rows
