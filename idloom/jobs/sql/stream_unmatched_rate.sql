-- uses: scope_rows
SELECT date_trunc('hour', make_timestamp(epoch_us(listed_at))) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (lower(ext_id) NOT IN (SELECT match_key FROM scope_rows)) AS n_unmatched,
       n_unmatched / n_lines AS unmatched_share
FROM (SELECT DISTINCT * FROM feed_archive WHERE listed_at IS NOT NULL)
GROUP BY hour_start
