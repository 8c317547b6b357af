-- The catalog hits of every configured load.
SELECT load_id, max_rows, ext_id FROM load_settings JOIN gene_catalog USING (db, organism)
WHERE list_contains(tags, tag)
