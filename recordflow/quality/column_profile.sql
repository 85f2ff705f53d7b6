WITH cells (column_name, value, is_empty, size) AS (
    SELECT 'title', title, title = '', length(title)::DOUBLE FROM movies
    UNION ALL SELECT 'image', image, image = '', length(image) FROM movies
    UNION ALL SELECT 'year', year::VARCHAR, false, year FROM movies
    UNION ALL SELECT 'rating', if(rating = 0, 0, rating)::VARCHAR, isnan(rating), rating FROM movies
    UNION ALL SELECT 'vote_count', vote_count::VARCHAR, false, vote_count FROM movies
    UNION ALL SELECT 'plot', plot, plot = '', length(plot) FROM movies
), measured AS (
    SELECT *, if(is_empty, NULL, size) AS measure,
        count(measure) OVER (PARTITION BY column_name, value) AS occurrences
    FROM cells
)
SELECT column_name, count(occurrences) AS total_rows,
    count(occurrences) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (is_empty) AS empty_rows,
    count(DISTINCT value) FILTER (measure IS NOT NULL) AS distinct_values,
    coalesce(max(occurrences), 0) AS top_count,
    min(measure) AS min_value, max(measure) AS max_value, avg(measure) AS mean_value
FROM (SELECT unnest(['title', 'image', 'year', 'rating', 'vote_count', 'plot']) AS column_name)
LEFT JOIN measured USING (column_name)
GROUP BY column_name
