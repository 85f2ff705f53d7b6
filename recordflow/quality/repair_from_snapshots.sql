-- uses: checked(movies), checked(movie_snapshots)
WITH sound AS (
    SELECT title, year,
        arg_max(rating, (snapshot_date, rating)) FILTER ('rating' NOT IN broken) AS rating,
        arg_max(vote_count, (snapshot_date, vote_count))
            FILTER ('vote_count' NOT IN broken) AS vote_count,
        arg_max(image, (snapshot_date, image)) FILTER ('image' NOT IN broken) AS image,
        arg_max(plot, (snapshot_date, plot)) FILTER ('plot' NOT IN broken) AS plot
    FROM checked_movie_snapshots
    WHERE title <> ''
    GROUP BY title, year
), paired AS (
    SELECT found, sound,
        list_filter(found.broken, lambda field: CASE field
            WHEN 'rating' THEN sound.rating IS NOT NULL
            WHEN 'vote_count' THEN sound.vote_count IS NOT NULL
            WHEN 'image' THEN sound.image IS NOT NULL
            WHEN 'plot' THEN sound.plot IS NOT NULL
        END) AS mended
    FROM checked_movies AS found
    LEFT JOIN sound ON found.title = sound.title AND found.year = sound.year
)
SELECT found.title AS title,
    if('image' IN mended, sound.image, found.image) AS image,
    found.year AS year,
    if('rating' IN mended, sound.rating, found.rating) AS rating,
    if('vote_count' IN mended, sound.vote_count, found.vote_count) AS vote_count,
    if('plot' IN mended, sound.plot, found.plot) AS plot,
    array_to_string(mended, ',') AS mended_fields,
    array_to_string(list_filter(found.broken, lambda field: field NOT IN mended), ',')
        AS broken_rules
FROM paired
