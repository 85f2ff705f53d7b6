-- uses: message_members, judged_messages
WITH numbers AS (
    SELECT message_id, key, try_cast(text AS DOUBLE) AS number
    FROM message_members
    WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(text, if(key = 'rating', '-?[0-9]+(\.[0-9]+)?', '-?[0-9]+'))
), repaired AS (
    SELECT message_id,
        try_cast(trunc(max(number) FILTER (key = 'year')) AS INT) AS year,
        try_cast(max(number) FILTER (key = 'rating') AS FLOAT) AS rating,
        try_cast(trunc(max(number) FILTER (key = 'vote_count')) AS INT) AS vote_count
    FROM numbers
    GROUP BY message_id
)
SELECT message_id, title, image, year, rating, vote_count, plot, year // 10 * 10 AS decade
FROM (SELECT message_id, title, image, plot FROM judged_messages WHERE reasons <> '')
JOIN repaired USING (message_id)
WHERE title <> '' AND image <> '' AND plot <> ''
    AND year BETWEEN 1900 AND 2025 AND rating BETWEEN 1 AND 10 AND vote_count >= 0
