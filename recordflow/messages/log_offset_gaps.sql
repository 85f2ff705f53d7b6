SELECT log_partition,
    lag(log_offset) OVER offsets + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    lag(received_at) OVER offsets AS before_at,
    received_at AS after_at
FROM movie_messages
WINDOW offsets AS (PARTITION BY log_partition ORDER BY log_offset, received_at)
QUALIFY missing > 0
