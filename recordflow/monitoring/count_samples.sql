SELECT DISTINCT job, instance, metric, push_id, pushed_at, value
FROM metric_pushes
WHERE isfinite(value) AND value >= 0
