-- uses: entry_fields
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day, field, fault,
    count(*) AS entries, count(DISTINCT page_id) AS pages, min(page_id) AS first_page_id
FROM entry_fields JOIN chart_pages USING (page_id)
WHERE fault IS NOT NULL
GROUP BY ALL
