WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before FROM feed_archive GROUP BY run_date
), ids AS (
    SELECT lower(ext_id) AS match_key, list(DISTINCT run_date) AS listed FROM feed_archive GROUP BY ALL
)
SELECT run_date, match_key, if(list_contains(listed, run_date), 'added', 'dropped') AS change,
       list_max([day FOR day IN listed IF day < run_date]) AS last_listed
FROM ids JOIN runs ON list_contains(listed, run_date) <> list_contains(listed, run_before)
