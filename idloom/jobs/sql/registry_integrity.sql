SELECT row_key, 'unknown_namespace' AS problem FROM registry ANTI JOIN id_namespaces USING (namespace_key)
UNION
SELECT row_key, 'unknown_type' FROM registry ANTI JOIN entity_types USING (entity_type_key)
UNION
SELECT row_key, 'unknown_user'
FROM (SELECT row_key, unnest([created_by, modified_by]) AS user_key FROM registry) ANTI JOIN load_users USING (user_key)
WHERE user_key IS NOT NULL
UNION
SELECT row_key, 'bad_flag' FROM registry
WHERE coalesce(is_private, -1) NOT IN (0, 1) OR coalesce(is_preferred, -1) NOT IN (0, 1)
UNION
SELECT row_key, 'missing_audit' FROM registry
WHERE created_by IS NULL OR modified_by IS NULL OR created_on IS NULL OR modified_on IS NULL
UNION
SELECT row_key, 'date_order' FROM registry WHERE modified_on < created_on
