-- uses: unmatched_ids
WITH forms AS (
    SELECT *, lower(ext_id).trim(' ' || chr(9) || chr(160)).regexp_replace('^gene:', '')
                           .regexp_replace('\.[0-9]+$', '').ltrim('0') AS normal_form
    FROM (SELECT ext_id, NULL AS entity_key FROM unmatched_ids UNION SELECT ext_id, entity_key FROM scope_rows)
)
SELECT u.ext_id, u.normal_form, count(DISTINCT s.entity_key) AS n_entities,
       CASE WHEN n_entities = 1 THEN min(s.entity_key) END AS entity_key
FROM forms u LEFT JOIN forms s ON s.normal_form = nullif(u.normal_form, '')
WHERE u.entity_key IS NULL
GROUP BY u.ext_id, u.normal_form
