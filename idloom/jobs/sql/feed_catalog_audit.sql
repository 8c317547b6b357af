-- uses: catalog_search
WITH listed AS (SELECT lower(ext_id) AS match_key, count(*) AS n_feed FROM feed GROUP BY ALL),
     hits AS (SELECT lower(ext_id) AS match_key, count(*) AS n_hits FROM catalog_search GROUP BY ALL),
     genes AS (SELECT lower(ext_id) AS gene, organism FROM gene_catalog WHERE db = 'gene')
SELECT match_key,
       CASE WHEN n_feed IS NULL THEN 'not_in_feed'
            WHEN match_key NOT IN (SELECT gene FROM genes) THEN 'not_in_catalog'
            WHEN match_key NOT IN (SELECT gene FROM genes WHERE organism = 'Mus musculus') THEN 'other_organism'
            ELSE 'not_tagged' END AS problem,
       coalesce(n_feed, 0) AS n_feed, coalesce(n_hits, 0) AS n_hits
FROM listed FULL JOIN hits USING (match_key)
WHERE listed.n_feed IS NULL OR hits.n_hits IS NULL
