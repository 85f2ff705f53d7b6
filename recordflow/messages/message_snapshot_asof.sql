-- uses: valid_messages, daily_lead_rows
SELECT message_id, sent.title, sent.year, sent.vote_count, snapshot_date,
    known.rating AS snapshot_rating, known.vote_count AS snapshot_votes,
    sent.vote_count::BIGINT - known.vote_count AS vote_gain
FROM valid_messages AS sent
ASOF LEFT JOIN daily_lead_rows AS known
    ON sent.title = known.title AND sent.year = known.year
    AND (sent_at AT TIME ZONE 'UTC')::DATE >= snapshot_date
