-- uses: stream_film_state
SELECT (row_number() OVER (ORDER BY rating DESC, vote_count DESC, title, year))::INT AS rank,
    title, year, rating, vote_count, last_message_id AS message_id
FROM stream_film_state
QUALIFY rank <= 250
