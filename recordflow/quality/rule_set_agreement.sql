-- uses: checked(movies)
SELECT batch_failures, stream_failures,
    CASE
        WHEN batch_failures = '' THEN if(stream_failures = '', 'both', 'batch_only')
        ELSE if(stream_failures = '', 'stream_only', 'neither')
    END AS accepted_by,
    count(*) AS row_count
FROM (
    SELECT coalesce(array_to_string(broken, ','), '') AS batch_failures,
        concat_ws(',',
            if(title = '', 'title', NULL),
            if(rating BETWEEN 1 AND 10 AND NOT isnan(rating), NULL, 'rating'),
            if(year BETWEEN 1900 AND 2025, NULL, 'year'),
            if(vote_count >= 0, NULL, 'vote_count'),
            if(image <> '', NULL, 'image'),
            if(plot <> '', NULL, 'plot')
        ) AS stream_failures
    FROM checked_movies
)
GROUP BY ALL
