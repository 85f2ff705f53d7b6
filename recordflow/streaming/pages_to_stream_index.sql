-- uses: page_records
SELECT *, year // 10 * 10 AS decade, count(*) AS copies
FROM (
    SELECT coalesce(title, 'Unknown') AS title, image, year, try_cast(rating AS FLOAT) AS rating,
        vote_count, plot
    FROM page_records
)
WHERE title <> '' AND image <> '' AND plot <> ''
    AND year BETWEEN 1900 AND 2025 AND rating BETWEEN 1 AND 10 AND vote_count >= 0
GROUP BY ALL
