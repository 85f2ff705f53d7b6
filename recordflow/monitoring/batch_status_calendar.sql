WITH pushes AS (
    SELECT *, (pushed_at AT TIME ZONE 'UTC')::DATE AS day FROM metric_pushes
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM pushes
)
SELECT instance, day,
    count(DISTINCT push_id) FILTER (
        job = 'batch_and_stream_metrics_collector' AND metric = 'spark_batch_success'
        AND value = 1 AND NOT isnan(value)
    ) AS successes,
    if(successes > 0, 'ok', 'missing') AS status,
    max(if(successes > 0, day, NULL)) OVER (PARTITION BY instance ORDER BY day) AS last_success_day,
    (day - last_success_day)::INT AS days_since_success
FROM (SELECT * FROM days, (SELECT DISTINCT instance FROM pushes))
LEFT JOIN pushes USING (instance, day)
GROUP BY instance, day
