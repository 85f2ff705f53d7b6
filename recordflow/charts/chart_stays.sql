-- uses: film_places
SELECT url, title, year,
    (row_number() OVER (PARTITION BY url, title, year ORDER BY pages_missed))::INT AS stay_no,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS pages, min(place) AS best_position
FROM (
    SELECT *,
        page_no - row_number() OVER (PARTITION BY url, title, year ORDER BY page_no) AS pages_missed
    FROM film_places
)
GROUP BY url, title, year, pages_missed
