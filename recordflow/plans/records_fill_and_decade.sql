SELECT coalesce(movies.title, 'Unknown') AS title, image, year,
    if(movies.rating IS NULL OR isnan(movies.rating), 0, movies.rating) AS rating,
    vote_count, plot,
    year // 10 * 10 AS decade,
    movies.title IS NULL AS title_filled,
    movies.rating IS NULL OR isnan(movies.rating) AS rating_filled
FROM movies
