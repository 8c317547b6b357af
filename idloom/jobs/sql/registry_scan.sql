SELECT r.*, n.name AS namespace_name, t.name AS type_name, u.name AS user_name
FROM registry r
LEFT JOIN id_namespaces n USING (namespace_key)
LEFT JOIN entity_types t USING (entity_type_key)
LEFT JOIN load_users u ON created_by = user_key
