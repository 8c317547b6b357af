-- The keys behind the standard load's names, and the largest row key in use.
SELECT (SELECT namespace_key FROM id_namespaces WHERE name = 'Entrez Gene') AS source_key,
       (SELECT namespace_key FROM id_namespaces WHERE name = 'GEO') AS target_key,
       (SELECT entity_type_key FROM entity_types WHERE name = 'Marker') AS type_key,
       (SELECT user_key FROM load_users WHERE name = 'Xref Load') AS loader_key,
       (SELECT coalesce(max(row_key), 0) FROM registry) AS top_key
