-- uses: scope_rows
SELECT DISTINCT ext_id FROM feed SEMI JOIN scope_rows ON lower(feed.ext_id) = match_key AND entity_rows > 1
