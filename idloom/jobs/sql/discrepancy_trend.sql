-- uses: past_verdicts
SELECT run_date, sum(n_feed)::BIGINT AS n_feed, sum(if(n_matches = 0, n_feed, 0))::BIGINT AS n_unmatched,
       count(*) FILTER (n_feed * n_matches > 1) AS n_ambiguous,
       count(*) FILTER (shared) AS n_shared,
       count(*) FILTER (accepted) AS n_links
FROM past_verdicts GROUP BY run_date
