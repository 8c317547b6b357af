-- uses: discrepancies, accepted_matches, old_links
SELECT (SELECT count(*) FROM feed) AS n_feed,
       count(*) FILTER (rule_no = 1) AS n_unmatched,
       count(*) FILTER (rule_no = 2) AS n_ambiguous,
       count(*) FILTER (rule_no = 3) AS n_shared,
       count(*) AS n_discrepancies,
       count(DISTINCT ext_id) AS n_rejected,
       (SELECT count(*) FROM accepted_matches) AS n_links,
       (SELECT count(*) FROM old_links) AS n_old_links,
       (SELECT top_key + 1 FROM standard_keys) AS next_key
FROM discrepancies
