SELECT * FROM registry WHERE namespace_key NOT IN (SELECT namespace_key FROM id_namespaces WHERE name = 'GEO')
