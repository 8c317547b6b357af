-- Each archived run's spellings, with every line counted once.
SELECT run_date, ext_id, count(DISTINCT line_id) AS n_feed FROM feed_archive GROUP BY ALL
