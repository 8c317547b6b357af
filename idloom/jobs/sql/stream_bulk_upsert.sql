-- uses: bulk_rows
SELECT * EXCLUDE (line_id, file_name) FROM (SELECT * FROM registry UNION ALL BY NAME SELECT * FROM bulk_rows)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY modified_on DESC NULLS LAST, line_id DESC NULLS LAST) = 1
