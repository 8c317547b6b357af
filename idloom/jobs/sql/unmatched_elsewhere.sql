-- uses: unmatched_ids, registry_scan
SELECT u.ext_id, namespace_key, entity_type_key, namespace_name, type_name,
       count(*) AS n_rows, count(DISTINCT entity_key) AS n_entities
FROM (SELECT DISTINCT ext_id FROM unmatched_ids) u JOIN registry_scan r ON lower(u.ext_id) = lower(r.ext_id)
GROUP BY ALL
