-- uses: run_spellings, scope_rows
SELECT run_date, f.ext_id, n_feed,
       CASE WHEN count(row_key) = 0 THEN 'unmatched'
            WHEN n_feed * count(row_key) > 1 THEN 'ambiguous'
            WHEN max(entity_rows) > 1 THEN 'shared'
            ELSE 'accepted' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN min(s.entity_key) END AS entity_key
FROM run_spellings f LEFT JOIN scope_rows s ON lower(f.ext_id) = match_key
GROUP BY run_date, f.ext_id, n_feed
