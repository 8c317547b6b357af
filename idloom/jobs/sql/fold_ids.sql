SELECT ext_id, lower(ext_id) AS match_key FROM feed
