-- uses: decoded_messages
SELECT *,
    year // 10 * 10 AS decade,
    concat_ws(',',
        if(title <> '', NULL, 'title'),
        if(year BETWEEN 1900 AND 2025, NULL, 'year'),
        if(rating BETWEEN 1 AND 10, NULL, 'rating'),
        if(vote_count >= 0, NULL, 'vote_count'),
        if(plot <> '', NULL, 'plot'),
        if(image <> '', NULL, 'image')
    ) AS reasons
FROM (
    SELECT * REPLACE (
        coalesce(title, 'Unknown') AS title,
        if(rating IS NULL OR isnan(rating), 0, rating)::FLOAT AS rating
    )
    FROM decoded_messages
)
