WITH ids AS (
    SELECT *, count(*) OVER (PARTITION BY namespace_key) AS size
    FROM (SELECT DISTINCT namespace_key, lower(ext_id) AS match_key FROM registry)
)
SELECT a.namespace_key AS namespace_a, b.namespace_key AS namespace_b, count(*) AS n_shared,
       count(*) / min(a.size) AS share_of_a, count(*) / min(b.size) AS share_of_b
FROM ids a JOIN ids b ON a.match_key = b.match_key AND a.namespace_key < b.namespace_key
GROUP BY ALL
