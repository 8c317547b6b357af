-- uses: link_records, old_links
SELECT ext_id,
       CASE WHEN n.entity_key IS NULL THEN if(ext_id IN (SELECT ext_id FROM feed), 'rejected', 'unlisted')
            WHEN count(o.row_key) = 0 THEN 'added'
            WHEN bool_or(o.entity_key = n.entity_key AND o.entity_type_key = n.entity_type_key) THEN 'kept'
            ELSE 'moved' END AS change,
       count(o.row_key) AS n_old, min(o.entity_key) AS old_entity_key, n.entity_key AS new_entity_key
FROM link_records n FULL JOIN old_links o USING (ext_id)
GROUP BY ext_id, n.entity_key
