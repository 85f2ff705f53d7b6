-- uses: judged_messages
WITH marked AS (
    SELECT *,
        sent_at > lag(sent_at) OVER (PARTITION BY producer ORDER BY sent_at) + INTERVAL 10 MINUTE
            AS starts
    FROM judged_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY producer ORDER BY sent_at) AS session
    FROM marked
)
SELECT producer, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS messages, count(*) FILTER (reasons <> '') AS invalid,
    max(received_at) AS last_received_at
FROM numbered
GROUP BY producer, session
