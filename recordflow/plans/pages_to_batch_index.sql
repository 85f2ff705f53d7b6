-- uses: page_records, checked(page_records)
SELECT url, title, image, year, rating, vote_count, plot, year // 10 * 10 AS decade
FROM checked_page_records
WHERE next_page IS NULL
QUALIFY bool_and(broken = []) OVER (PARTITION BY url)
