WITH stamps AS (
    SELECT created_by AS user_key, namespace_key, created_on AS day, 'created' AS kind FROM registry
    UNION ALL
    SELECT modified_by, namespace_key, modified_on, 'edited' FROM registry WHERE modified_on > created_on
)
SELECT user_key, namespace_key, date_trunc('month', day)::DATE AS month, name AS user_name,
       count(*) FILTER (kind = 'created') AS n_created, count(*) FILTER (kind = 'edited') AS n_edited
FROM stamps LEFT JOIN load_users USING (user_key)
WHERE user_key IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
