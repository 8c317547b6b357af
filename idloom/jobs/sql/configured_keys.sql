-- The keys of every configured load; a name that is absent or repeated has none.
SELECT load_id,
       (SELECT min(namespace_key) FROM id_namespaces WHERE name = source_name HAVING count(*) = 1) AS source_key,
       (SELECT min(namespace_key) FROM id_namespaces WHERE name = target_name HAVING count(*) = 1) AS target_key,
       (SELECT min(entity_type_key) FROM entity_types WHERE name = type_name HAVING count(*) = 1) AS type_key,
       (SELECT min(user_key) FROM load_users WHERE name = user_name HAVING count(*) = 1) AS loader_key
FROM load_settings
