-- uses: old_links, scope_rows
SELECT l.row_key, l.ext_id, l.entity_key,
       CASE WHEN l.entity_type_key <> (SELECT type_key FROM standard_keys) THEN 'other_type'
            WHEN count(s.row_key) = 0 THEN 'unmatched'
            WHEN count(s.row_key) > 1 THEN 'ambiguous'
            WHEN min(s.entity_key) <> l.entity_key THEN 'moved'
            WHEN min(entity_rows) > 1 THEN 'shared' END AS problem
FROM old_links l LEFT JOIN scope_rows s ON lower(l.ext_id) = match_key
GROUP BY l.row_key, l.ext_id, l.entity_key, l.entity_type_key
HAVING problem IS NOT NULL
