-- uses: configured_matches
WITH counted AS (
    SELECT *, (SELECT count(*) FROM load_hits h WHERE h.load_id = k.load_id) AS n_feed,
           (SELECT count(*) FROM configured_matches m WHERE m.load_id = k.load_id) AS n_accepted
    FROM configured_keys k
)
SELECT load_id,
       CASE WHEN n_feed = 0 THEN 'empty_feed'
            WHEN target_key IS NULL THEN 'bad_target'
            WHEN source_key IS NULL THEN 'bad_source'
            WHEN type_key IS NULL THEN 'bad_type'
            WHEN loader_key IS NULL THEN 'bad_user'
            WHEN n_accepted = 0 THEN 'no_links'
            ELSE 'ok' END AS outcome,
       n_feed, CASE WHEN outcome IN ('no_links', 'ok') THEN n_accepted END AS n_links
FROM counted
