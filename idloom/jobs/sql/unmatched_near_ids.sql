-- DuckDB's levenshtein counts bytes, so the three kinds of edit are spelled out by code point.
-- uses: unmatched_ids
WITH known AS (
    SELECT match_key AS candidate, count(DISTINCT entity_key) AS n_entities FROM scope_rows GROUP BY ALL
), typed AS (
    SELECT DISTINCT ext_id, lower(ext_id) AS folded FROM unmatched_ids
), known_cuts AS (
    SELECT *, left(candidate, pos) || substr(candidate, pos + 2) AS cut
    FROM (SELECT *, unnest(range(length(candidate))) AS pos FROM known)
), typed_cuts AS (
    SELECT *, left(folded, pos) || substr(folded, pos + 2) AS cut
    FROM (SELECT *, unnest(range(length(folded))) AS pos FROM typed)
)
SELECT ext_id, candidate, n_entities FROM typed JOIN known_cuts ON folded = cut
UNION
SELECT ext_id, candidate, n_entities FROM typed_cuts JOIN known ON cut = candidate
UNION
SELECT ext_id, candidate, n_entities FROM typed_cuts JOIN known_cuts USING (pos, cut)
