SELECT DISTINCT job, instance, metric, push_id, pushed_at, type, help, value
FROM metric_pushes
QUALIFY rank() OVER (PARTITION BY job, instance ORDER BY pushed_at DESC, push_id DESC) = 1
