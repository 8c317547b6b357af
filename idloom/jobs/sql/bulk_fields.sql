-- Every bulk line split into its fields, with the first fault of its form.
WITH split AS (
    SELECT line_id, file_name, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS fields FROM bulk_lines
), single AS (
    SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_no
    FROM split WHERE len(fields) = 13
), judged AS (
    SELECT line_id, field_no,
           CASE WHEN field IS NULL THEN if(field_no IN (1, 2, 5, 6, 7), 'null_field', NULL)
                WHEN field_no IN (2, 3) THEN NULL
                WHEN field_no IN (12, 13)
                    THEN if(length(field) = 10 AND TRY_CAST(field AS DATE)::VARCHAR = field, NULL, 'bad_date')
                WHEN NOT regexp_full_match(field, '-?[0-9]+') OR TRY_CAST(field AS BIGINT) IS NULL THEN 'bad_integer'
                WHEN field_no IN (8, 9) AND TRY_CAST(field AS INT) IS NULL THEN 'bad_integer' END AS fault
    FROM single
), leftmost AS (
    SELECT line_id, arg_min(fault, field_no) AS fault, min(field_no) AS field_no
    FROM judged WHERE fault IS NOT NULL GROUP BY line_id
)
SELECT split.*, if(len(fields) = 13, fault, 'field_count') AS fault, field_no
FROM split LEFT JOIN leftmost USING (line_id)
