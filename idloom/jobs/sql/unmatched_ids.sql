-- uses: scope_rows
SELECT ext_id FROM feed ANTI JOIN scope_rows ON lower(feed.ext_id) = match_key
