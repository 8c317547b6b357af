-- uses: rejected_ids
SELECT r.ext_id, row_key, entity_key, entity_rows,
       (SELECT min(o.match_key) FROM scope_rows o
        WHERE o.entity_key = s.entity_key AND o.match_key <> s.match_key) AS other_id,
       name AS user_name, created_on
FROM rejected_ids r JOIN scope_rows s ON lower(r.ext_id) = match_key
LEFT JOIN load_users ON created_by = user_key
