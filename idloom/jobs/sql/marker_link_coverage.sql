-- uses: accepted_matches, match_ids
WITH markers AS (
    SELECT entity_key, count(*) FILTER (namespace_key = source_key) AS n_source_rows,
           bool_or(namespace_key = target_key) AS had_link
    FROM registry JOIN standard_keys ON entity_type_key = type_key GROUP BY ALL
), linked AS (
    SELECT entity_key, count(*) AS n_accepted FROM accepted_matches GROUP BY ALL
)
SELECT entity_key,
       CASE WHEN n_accepted > 0 THEN 'linked'
            WHEN entity_key IN (SELECT entity_key FROM match_ids) THEN 'rejected'
            WHEN n_source_rows > 0 THEN 'not_in_feed'
            ELSE 'no_source_id' END AS status,
       n_source_rows, coalesce(n_accepted, 0) AS n_links, had_link
FROM markers LEFT JOIN linked USING (entity_key)
