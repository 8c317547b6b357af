WITH ids AS (
    SELECT entity_type_key, entity_key, namespace_key, ext_id, count(*) FILTER (is_preferred = 1) > 0 AS preferred
    FROM registry WHERE is_private = 0 GROUP BY ALL
)
SELECT entity_type_key, entity_key, namespace_key, count(*) AS n_ids,
       list(ext_id ORDER BY preferred DESC, ext_id)[:5] AS top_ids
FROM ids GROUP BY ALL
