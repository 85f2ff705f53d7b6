-- uses: counter_steps
SELECT instance, metric, life_no, min(pushed_at) AS started_at, max(pushed_at) AS ended_at,
    count(*) AS samples,
    last(value ORDER BY pushed_at, push_id) AS final_value,
    sum(final_value) OVER (PARTITION BY instance, metric ORDER BY life_no) AS lifetime_total
FROM (
    SELECT *, (1 + count(*) FILTER (value < previous) OVER (
        PARTITION BY instance, metric ORDER BY pushed_at, push_id
    ))::INT AS life_no
    FROM counter_steps
)
GROUP BY instance, metric, life_no
