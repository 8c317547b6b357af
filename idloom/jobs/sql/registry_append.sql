-- uses: bulk_line_validation
SELECT * FROM registry
UNION ALL
SELECT * EXCLUDE (line_id, file_name) FROM bulk_rows ANTI JOIN bulk_line_validation USING (line_id)
