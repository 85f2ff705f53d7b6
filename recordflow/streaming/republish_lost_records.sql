-- uses: page_records, decoded_messages
SELECT page_id, position, title, image, year, rating, vote_count, plot
FROM page_records AS listed
WHERE NOT EXISTS (
    FROM decoded_messages AS sent
    WHERE sent.title IS NOT DISTINCT FROM listed.title
        AND sent.year = listed.year AND sent.vote_count = listed.vote_count
        AND sent_at >= fetched_at AND sent_at < fetched_at + INTERVAL 30 MINUTE
)
