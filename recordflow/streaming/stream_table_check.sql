-- uses: valid_messages
SELECT message_id, title, year, vote_count, coalesce(row_count, 0) AS table_rows, table_votes,
    CASE
        WHEN row_count IS NULL THEN 'unknown_film'
        WHEN table_votes IS NULL THEN 'no_votes'
        WHEN vote_count < table_votes THEN 'behind'
        WHEN vote_count = table_votes THEN 'same'
        ELSE 'ahead'
    END AS status
FROM valid_messages
LEFT JOIN (
    SELECT title, year, count(*) AS row_count, max(vote_count) AS table_votes
    FROM movies
    GROUP BY title, year
) USING (title, year)
