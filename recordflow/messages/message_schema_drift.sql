-- uses: message_members
WITH observed AS (
    SELECT key AS field, received_at,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_type
    FROM message_members JOIN movie_messages USING (message_id)
    UNION ALL
    SELECT '', received_at, 'unreadable'
    FROM movie_messages
    WHERE try(json_type(decode(value))) IS DISTINCT FROM 'OBJECT'
)
SELECT field, json_type,
    field IN ('title', 'image', 'year', 'rating', 'vote_count', 'plot') AS known,
    count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM observed
GROUP BY ALL
