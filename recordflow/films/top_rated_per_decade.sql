-- uses: rated_films
SELECT decade,
    (row_number() OVER (
        PARTITION BY decade ORDER BY rating DESC, vote_count DESC, title, year
    ))::INT AS rank,
    title, year, rating, vote_count
FROM rated_films
QUALIFY rank <= 10
