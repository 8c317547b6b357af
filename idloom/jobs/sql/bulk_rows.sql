-- The well-formed bulk lines as registry rows.
-- uses: bulk_fields
SELECT line_id, file_name, fields[1]::BIGINT AS row_key, fields[2] AS ext_id, fields[3] AS id_prefix,
       fields[4]::BIGINT AS id_number, fields[5]::BIGINT AS namespace_key, fields[6]::BIGINT AS entity_key,
       fields[7]::BIGINT AS entity_type_key, fields[8]::INT AS is_private, fields[9]::INT AS is_preferred,
       fields[10]::BIGINT AS created_by, fields[11]::BIGINT AS modified_by,
       fields[12]::DATE AS created_on, fields[13]::DATE AS modified_on
FROM (SELECT * REPLACE (if(fault IS NULL, fields, NULL) AS fields) FROM bulk_fields)
WHERE fault IS NULL
