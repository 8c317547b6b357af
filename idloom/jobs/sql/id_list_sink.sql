SELECT ext_id FROM feed
