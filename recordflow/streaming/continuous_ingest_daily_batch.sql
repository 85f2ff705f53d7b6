-- uses: good_pages, page_records, checked(page_records)
WITH day_ends AS (
    SELECT DISTINCT (floor(epoch(fetched_at) / 86400) + 1) * 86400 AS midnight FROM chart_pages
), runs AS (
    SELECT page.page_id, count(midnight) AS days
    FROM good_pages AS page
    LEFT JOIN good_pages AS later ON later.page_id = page.next_page
    LEFT JOIN day_ends
        ON midnight > epoch(page.fetched_at) AND midnight <= coalesce(epoch(later.fetched_at), midnight)
    GROUP BY ALL
)
SELECT title, image, year, rating, vote_count, plot,
    count(*) FILTER (next_page IS NULL) AS table_rows,
    table_rows AS snapshot_rows,
    count(*) AS messages,
    sum(if(is_clean, days, 0))::BIGINT AS batch_docs
FROM (SELECT *, bool_and(broken = []) OVER (PARTITION BY page_id) AS is_clean FROM checked_page_records)
JOIN runs USING (page_id)
GROUP BY title, image, year, rating, vote_count, plot
