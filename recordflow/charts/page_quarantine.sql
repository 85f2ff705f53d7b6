-- uses: all_pages, page_lists(all_pages), page_entries
SELECT origin, page_id, url, coalesce(unlisted, 'faulty_entries') AS reason,
    coalesce(faults, 0)::INT AS faulty_entries
FROM page_lists_all_pages
LEFT JOIN (
    SELECT 'chart_pages' AS origin, page_id, count(*) AS faults
    FROM page_entries
    WHERE faulty
    GROUP BY page_id
) USING (origin, page_id)
WHERE unlisted IS NOT NULL OR faults > 0
