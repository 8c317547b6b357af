-- uses: past_verdicts
WITH loaded AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run FROM past_verdicts WHERE accepted GROUP BY run_date
), linked AS (
    SELECT *, run - row_number() OVER (PARTITION BY ext_id, entity_key ORDER BY run) AS series
    FROM past_verdicts JOIN loaded USING (run_date) WHERE accepted
), periods AS (
    SELECT ext_id, entity_key, min(run_date) AS valid_from, max(run) AS last_run, count(*)::INT AS n_runs
    FROM linked GROUP BY ext_id, entity_key, series
)
SELECT ext_id, valid_from, run_date AS valid_to, entity_key, n_runs FROM periods LEFT JOIN loaded ON run = last_run + 1
