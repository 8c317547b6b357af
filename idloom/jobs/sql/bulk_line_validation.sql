-- uses: bulk_rows
WITH keyed AS (
    SELECT line_id, file_name,
           CASE WHEN row_key IN (SELECT row_key FROM registry) THEN 'key_exists'
                WHEN line_id > min(line_id) OVER (PARTITION BY row_key) THEN 'key_repeated' END AS fault
    FROM bulk_rows
)
SELECT line_id, file_name, fault, field_no FROM bulk_fields WHERE fault IS NOT NULL
UNION ALL
SELECT line_id, file_name, fault, NULL FROM keyed WHERE fault IS NOT NULL
