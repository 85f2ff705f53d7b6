-- uses: page_lists(chart_pages), page_entries
SELECT page_id, url, fetched_at,
    row_number() OVER fetches AS page_no,
    lag(page_id) OVER fetches AS previous_page,
    lead(page_id) OVER fetches AS next_page
FROM page_lists_chart_pages
WHERE unlisted IS NULL AND page_id NOT IN (SELECT page_id FROM page_entries WHERE faulty)
WINDOW fetches AS (PARTITION BY url ORDER BY fetched_at, page_id)
