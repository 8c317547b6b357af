-- uses: rejected_ids, past_verdicts
SELECT ext_id, count(run_date)::INT AS n_listed, (count(*) FILTER (NOT accepted))::INT AS n_rejected,
       min(run_date) FILTER (NOT accepted) AS first_rejected, max(run_date) FILTER (accepted) AS last_accepted
FROM rejected_ids LEFT JOIN past_verdicts USING (ext_id)
GROUP BY ext_id
