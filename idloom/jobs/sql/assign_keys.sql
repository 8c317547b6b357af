SELECT row_key, row_number() OVER (ORDER BY namespace_key, ext_id, row_key) AS new_key FROM registry
