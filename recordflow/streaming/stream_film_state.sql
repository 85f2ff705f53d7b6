-- uses: valid_messages
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY title, year ORDER BY sent_at, message_id) AS message_no,
        count(*) OVER (PARTITION BY title, year) AS messages
    FROM valid_messages
)
SELECT title, year, oldest.messages,
    oldest.sent_at AS first_sent_at, oldest.rating AS first_rating,
    newest.message_id AS last_message_id, newest.sent_at AS last_sent_at,
    newest.rating, newest.vote_count,
    newest.vote_count::BIGINT - oldest.vote_count AS vote_gain
FROM numbered AS oldest JOIN numbered AS newest USING (title, year)
WHERE oldest.message_no = 1 AND newest.message_no = newest.messages
