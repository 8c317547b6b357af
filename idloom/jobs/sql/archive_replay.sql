-- uses: stream_feed_outcomes, old_links
WITH runs AS (
    SELECT run_date, sum(n_feed)::BIGINT AS n_feed, count(entity_key) AS n_links FROM stream_feed_outcomes GROUP BY ALL
)
SELECT run_date, n_feed, n_links,
       coalesce(lag(n_links) OVER so_far, (SELECT count(*) FROM old_links)) AS n_deleted,
       (top_key + sum(n_links) OVER so_far - n_links + 1)::BIGINT AS first_key,
       (top_key + sum(n_links) OVER so_far)::BIGINT AS last_key
FROM runs, standard_keys WHERE n_links > 0
WINDOW so_far AS (ORDER BY run_date)
UNION ALL
SELECT run_date, n_feed, 0, 0, NULL, NULL FROM runs WHERE n_links = 0
