-- uses: load_hits
SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY ext_id) AS pos, ext_id,
       count(*) OVER (PARTITION BY load_id) AS n_hits, coalesce(n_hits > max_rows, false) AS truncated
FROM load_hits
QUALIFY max_rows IS NULL OR pos <= max_rows
