-- uses: decoded_messages, judged_messages
SELECT producer, count(*) AS messages,
    count(*) FILTER (reasons <> '') AS invalid,
    count(*) FILTER (
        coalesce(title, image, plot) IS NULL AND coalesce(year, rating, vote_count) IS NULL
    ) AS blank,
    count(value) - count(DISTINCT value) AS repeats,
    count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS late,
    count(*) FILTER (sent_at > received_at) AS clock_ahead,
    invalid / messages AS invalid_share
FROM decoded_messages JOIN (SELECT message_id, reasons FROM judged_messages) USING (message_id)
GROUP BY producer
