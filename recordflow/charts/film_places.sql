-- uses: page_records
SELECT url, page_id, page_no, next_page, fetched_at, title, year, min(position) AS place
FROM page_records
WHERE title <> ''
GROUP BY ALL
