-- uses: valid_messages
SELECT message_id, title, year, sent_at, vote_count,
    lag(message_id) OVER film AS previous_message_id,
    lag(vote_count) OVER film AS previous_votes,
    previous_votes::BIGINT - vote_count AS votes_lost
FROM valid_messages
WINDOW film AS (PARTITION BY title, year ORDER BY sent_at, message_id)
QUALIFY votes_lost > 0
