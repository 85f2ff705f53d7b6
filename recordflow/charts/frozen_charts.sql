-- uses: page_records
WITH contents AS (
    SELECT url, page_no, page_id, fetched_at,
        list((title, image, year, rating, vote_count, plot) ORDER BY position) AS records
    FROM page_records
    GROUP BY ALL
)
SELECT url, arg_min(page_id, page_no) AS first_page_id,
    min(fetched_at) AS frozen_from, max(fetched_at) AS frozen_to, count(*) AS pages
FROM (
    SELECT *, page_no - row_number() OVER (PARTITION BY url, records ORDER BY page_no) AS run
    FROM contents
)
GROUP BY url, records, run
HAVING frozen_to - frozen_from >= INTERVAL 1 HOUR
