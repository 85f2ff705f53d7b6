-- uses: message_members
SELECT *
FROM movie_messages
LEFT JOIN (
    SELECT message_id,
        max(text) FILTER (key = 'title') AS title,
        max(text) FILTER (key = 'image') AS image,
        max(try_cast(text AS INT)) FILTER (key = 'year' AND type LIKE '%BIGINT') AS year,
        max(try_cast(text AS FLOAT))
            FILTER (key = 'rating' AND (type <> 'VARCHAR' OR text = 'NaN')) AS rating,
        max(try_cast(text AS INT))
            FILTER (key = 'vote_count' AND type LIKE '%BIGINT') AS vote_count,
        max(text) FILTER (key = 'plot') AS plot
    FROM message_members
    GROUP BY message_id
) USING (message_id)
