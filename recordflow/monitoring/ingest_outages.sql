-- uses: count_samples
SELECT instance, pushed_at AS last_push_at,
    lead(pushed_at) OVER (PARTITION BY instance ORDER BY pushed_at, push_id) AS resumed_at,
    (
        epoch_us(coalesce(resumed_at, (SELECT max(pushed_at) FROM metric_pushes)))
        - epoch_us(pushed_at)
    ) / 3600e6 AS silent_hours
FROM count_samples
WHERE job = 'scraper' AND metric = 'scraped_records_total'
QUALIFY silent_hours > 0.75
