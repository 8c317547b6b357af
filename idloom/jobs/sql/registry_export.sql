WITH written AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM registry
    WHERE NOT regexp_matches(concat(ext_id, id_prefix), '[\t\r\n\\]')
)
SELECT row_key::BIGINT AS row_key, concat_ws(chr(9), *COLUMNS(*)) AS line FROM written
