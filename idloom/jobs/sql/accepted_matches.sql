-- uses: feed_outcomes
SELECT ext_id, entity_key FROM feed_outcomes WHERE accepted
