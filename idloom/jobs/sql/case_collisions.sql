SELECT namespace_key, lower(ext_id) AS match_key, list(DISTINCT ext_id ORDER BY ext_id) AS spellings,
       count(*) AS n_rows, count(DISTINCT (entity_type_key, entity_key)) AS n_entities
FROM registry
GROUP BY ALL HAVING count(DISTINCT ext_id) > 1
