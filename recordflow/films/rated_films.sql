SELECT title, year, rating, vote_count, year // 10 * 10 AS decade, floor(rating)::INT AS band
FROM movies
WHERE title <> '' AND year BETWEEN 1900 AND 2025 AND vote_count >= 0
    AND rating BETWEEN 0 AND 10 AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY vote_count DESC, rating DESC) = 1
