SELECT row_key, ext_id, regexp_replace(ext_id, '[0-9]+$', '') AS id_prefix,
       TRY_CAST(regexp_extract(ext_id, '[0-9]+$') AS BIGINT) AS id_number
FROM registry
EXCEPT
SELECT row_key, ext_id, id_prefix, id_number FROM registry
