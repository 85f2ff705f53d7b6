-- uses: counter_steps
SELECT instance, hour_start,
    sum(if(metric = 'valid_rows_processed', increase, 0)) AS valid_rows,
    sum(if(metric = 'invalid_rows_processed', increase, 0)) AS invalid_rows,
    sum(increase) / 3600 AS rows_per_second,
    invalid_rows / nullif(sum(increase), 0) AS invalid_share
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, pushed_at) AS hour_start,
        if(previous IS NULL OR value < previous, value, value - previous) AS increase
    FROM counter_steps
)
GROUP BY instance, hour_start
