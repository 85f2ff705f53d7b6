-- uses: judged_messages
SELECT *,
    (sum(valid) OVER (ORDER BY window_start))::BIGINT AS valid_total,
    (sum(invalid) OVER (ORDER BY window_start))::BIGINT AS invalid_total
FROM (
    SELECT window_start,
        count(*) FILTER (reasons = '') AS valid,
        count(*) FILTER (reasons <> '') AS invalid,
        count(*) FILTER (received_at >= window_start + INTERVAL 30 MINUTE) AS late
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, sent_at) AS window_start FROM judged_messages)
    GROUP BY window_start
)
