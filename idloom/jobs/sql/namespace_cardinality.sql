WITH counted AS (
    SELECT *, count(*) OVER same_id AS id_rows, count(DISTINCT entity_key) OVER same_id AS id_entities,
           count(*) OVER same_entity AS entity_rows, count(DISTINCT lower(ext_id)) OVER same_entity AS entity_ids
    FROM registry
    WINDOW same_id AS (PARTITION BY namespace_key, entity_type_key, lower(ext_id)),
           same_entity AS (PARTITION BY namespace_key, entity_type_key, entity_key)
)
SELECT namespace_key, entity_type_key, count(*) AS n_rows, count(DISTINCT lower(ext_id)) AS n_ids,
       count(DISTINCT entity_key) AS n_entities, count(DISTINCT (lower(ext_id), entity_key)) AS n_pairs,
       count(*) FILTER (id_rows = 1 AND entity_rows = 1) AS n_linkable,
       max(id_entities) AS max_entities_per_id, max(entity_ids) AS max_ids_per_entity
FROM counted GROUP BY ALL
