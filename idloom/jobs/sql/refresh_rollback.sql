-- uses: link_records, old_links
SELECT row_key, action, ext_id, entity_key, entity_type_key, created_by, created_on
FROM (SELECT *, 'removed' AS action FROM link_records UNION ALL BY NAME SELECT *, 'restored' AS action FROM old_links)
WHERE EXISTS (FROM link_records)
