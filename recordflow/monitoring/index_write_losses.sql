-- uses: count_samples, counter_steps
SELECT *, greatest(counted_rows - index_growth, 0) AS shortfall
FROM (
    SELECT readings.*, (
        SELECT coalesce(sum(if(value >= previous, value - previous, value)), 0)
        FROM counter_steps
        WHERE instance = readings.instance AND metric = 'valid_rows_processed'
            AND pushed_at > period_start AND pushed_at <= period_end
    ) AS counted_rows
    FROM (
        SELECT push_id, instance,
            lag(pushed_at) OVER pushes AS period_start,
            pushed_at AS period_end,
            value - lag(value) OVER pushes AS index_growth
        FROM count_samples
        WHERE job = 'batch_and_stream_metrics_collector' AND metric = 'stream_valid_rows_total'
            AND value > 0
        WINDOW pushes AS (PARTITION BY instance ORDER BY pushed_at, push_id)
        QUALIFY period_start IS NOT NULL
    ) AS readings
)
