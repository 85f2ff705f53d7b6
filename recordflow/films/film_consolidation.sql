WITH usable AS (
    SELECT title, year, nullif(image, '') AS image,
        if(rating BETWEEN 0 AND 10 AND NOT isnan(rating), rating, NULL) AS rating,
        if(vote_count >= 0, vote_count, NULL) AS vote_count, nullif(plot, '') AS plot
    FROM movies
    WHERE title <> '' AND year IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY title, year
        ORDER BY vote_count DESC NULLS LAST, rating DESC NULLS LAST,
            image DESC NULLS LAST, plot DESC NULLS LAST
    ) AS place
    FROM usable
)
SELECT title, any_value(image ORDER BY place) AS image, year,
    any_value(rating ORDER BY place) AS rating,
    any_value(vote_count ORDER BY place) AS vote_count,
    any_value(plot ORDER BY place) AS plot,
    count(*) AS row_count,
    concat_ws(',',
        if(count(DISTINCT image) > 1, 'image', NULL),
        if(count(DISTINCT rating) > 1, 'rating', NULL),
        if(count(DISTINCT vote_count) > 1, 'vote_count', NULL),
        if(count(DISTINCT plot) > 1, 'plot', NULL)
    ) AS conflicts
FROM ranked
GROUP BY title, year
