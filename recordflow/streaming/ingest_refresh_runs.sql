-- uses: page_records
SELECT url, position, page_id, fetched_at, title, image, year, rating, vote_count, plot
FROM page_records
WHERE next_page IS NULL
