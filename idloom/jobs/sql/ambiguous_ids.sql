-- uses: match_ids
SELECT ext_id FROM match_ids GROUP BY ext_id HAVING sum(n_pairs) > 1
