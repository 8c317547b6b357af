-- uses: accepted_matches, registry_scan
WITH best AS (
    SELECT entity_key, namespace_name, first(ext_id ORDER BY is_preferred IS DISTINCT FROM 1, row_key) AS id
    FROM registry_scan WHERE type_name = 'Marker' AND is_private = 0 GROUP BY ALL
)
SELECT ext_id, entity_key,
       min(id) FILTER (namespace_name = 'Marker Register') AS register_id,
       min(id) FILTER (namespace_name = 'Gene Model') AS model_id,
       min(id) FILTER (namespace_name = 'Protein Store') AS protein_id
FROM accepted_matches LEFT JOIN best USING (entity_key)
GROUP BY ALL
