-- uses: judged_messages, batch_rules
WITH per_producer AS (
    SELECT producer, field, count(*) AS messages,
        count(*) FILTER (field IN string_split(reasons, ',')) AS failing
    FROM (SELECT *, unnest((SELECT list(rule) FROM batch_rules)) AS field FROM judged_messages)
    GROUP BY ALL
), compared AS (
    SELECT *,
        sum(messages) OVER (PARTITION BY field) - messages AS other_messages,
        sum(failing) OVER (PARTITION BY field) - failing AS other_failing,
        (failing + other_failing) / (messages + other_messages) AS pooled
    FROM per_producer
)
SELECT producer, field, messages, failing,
    failing / messages AS failing_share,
    other_failing / nullif(other_messages, 0) AS others_share,
    (failing_share - others_share) / nullif(
        sqrt(pooled * (1 - pooled) * (1 / messages + 1 / nullif(other_messages, 0))), 0
    ) AS z_score
FROM compared
WHERE failing > 0
