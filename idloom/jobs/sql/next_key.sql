SELECT coalesce(max(row_key), 0) + 1 AS next_key FROM registry
