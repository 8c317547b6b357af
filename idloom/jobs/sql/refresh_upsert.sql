-- uses: accepted_matches, old_links
WITH oldest AS (
    SELECT old_links.* FROM old_links JOIN standard_keys ON entity_type_key = type_key
    QUALIFY row_key = min(row_key) OVER (PARTITION BY ext_id)
)
SELECT row_key, ext_id, a.entity_key, created_on,
       if(a.entity_key = o.entity_key, modified_on, DATE '2024-01-31') AS modified_on,
       if(a.entity_key = o.entity_key, 'kept', 'updated') AS action
FROM accepted_matches a JOIN oldest o USING (ext_id)
UNION ALL
SELECT (SELECT top_key FROM standard_keys) + row_number() OVER (ORDER BY ext_id), ext_id, entity_key,
       DATE '2024-01-31', DATE '2024-01-31', 'inserted'
FROM accepted_matches ANTI JOIN oldest USING (ext_id)
