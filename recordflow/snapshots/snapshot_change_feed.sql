-- uses: daily_lead_rows
SELECT coalesce(today.snapshot_date, earlier.next_date) AS snapshot_date,
    coalesce(today.title, earlier.title) AS title,
    coalesce(today.year, earlier.year) AS year,
    CASE
        WHEN earlier.title IS NULL THEN 'insert'
        WHEN today.title IS NULL THEN 'delete'
        ELSE 'update'
    END AS change,
    if(change = 'delete', earlier.image, today.image) AS image,
    if(change = 'delete', earlier.rating, today.rating) AS rating,
    if(change = 'delete', earlier.vote_count, today.vote_count) AS vote_count,
    if(change = 'delete', earlier.plot, today.plot) AS plot,
    if(change <> 'update', '', concat_ws(',',
        if(today.image IS DISTINCT FROM earlier.image, 'image', NULL),
        if(today.rating IS DISTINCT FROM earlier.rating, 'rating', NULL),
        if(today.vote_count IS DISTINCT FROM earlier.vote_count, 'vote_count', NULL),
        if(today.plot IS DISTINCT FROM earlier.plot, 'plot', NULL)
    )) AS changed_fields
FROM daily_lead_rows AS today
FULL JOIN (SELECT * FROM daily_lead_rows WHERE next_date IS NOT NULL) AS earlier
    ON today.title = earlier.title AND today.year = earlier.year
    AND today.snapshot_date = earlier.next_date
WHERE change <> 'update' OR changed_fields <> ''
