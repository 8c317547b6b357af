WITH RECURSIVE marker_rows AS (
    SELECT *, namespace_key || ':' || lower(ext_id) AS id FROM registry
    WHERE entity_type_key IN (SELECT entity_type_key FROM entity_types WHERE name = 'Marker')
), held AS (
    SELECT entity_key, id, count(*) OVER (PARTITION BY entity_key) AS size FROM marker_rows GROUP BY entity_key, id
), duplicates AS (
    SELECT a.entity_key, b.entity_key AS other FROM held a JOIN held b ON a.id = b.id AND a.entity_key <> b.entity_key
    GROUP BY a.entity_key, b.entity_key, a.size, b.size HAVING count(*) >= 2 AND 3 * count(*) >= a.size + b.size
), reachable AS (
    FROM duplicates UNION SELECT r.entity_key, d.other FROM reachable r JOIN duplicates d ON r.other = d.entity_key
)
SELECT row_key, entity_key AS old_entity_key, new_entity_key,
       first(row_key) OVER (PARTITION BY new_entity_key, id ORDER BY is_preferred IS DISTINCT FROM 1, row_key)
           AS kept_key
FROM marker_rows JOIN (SELECT entity_key, min(other) AS new_entity_key FROM reachable GROUP BY ALL) USING (entity_key)
