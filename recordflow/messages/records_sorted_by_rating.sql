-- uses: valid_messages
SELECT message_id, row_number() OVER (ORDER BY rating DESC, message_id) AS position,
    title, year, rating, vote_count, decade
FROM valid_messages
