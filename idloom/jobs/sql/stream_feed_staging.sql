SELECT DISTINCT line_id, run_date, ext_id, epoch_us(received_at) - epoch_us(listed_at) > 3600000000 AS is_late
FROM feed_archive
