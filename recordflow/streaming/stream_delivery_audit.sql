-- uses: page_records, decoded_messages
SELECT page_id, url, count(*) AS records, count(*) FILTER (arrived) AS delivered,
    CASE delivered WHEN records THEN 'complete' WHEN 0 THEN 'lost' ELSE 'partial' END AS status
FROM (
    SELECT page_id, url, EXISTS (
        SELECT 1
        FROM decoded_messages AS message
        WHERE message.title IS NOT DISTINCT FROM listed.title
            AND message.year = listed.year AND message.vote_count = listed.vote_count
            AND sent_at >= fetched_at AND sent_at < fetched_at + INTERVAL 30 MINUTE
    ) AS arrived
    FROM page_records AS listed
)
GROUP BY page_id, url
