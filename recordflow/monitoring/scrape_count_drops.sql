-- uses: count_samples
SELECT push_id, instance, pushed_at, value, median(value) OVER recent AS baseline
FROM count_samples
WHERE job = 'scraper' AND metric = 'scraped_records_total'
WINDOW recent AS (
    PARTITION BY instance ORDER BY pushed_at, push_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 5 AND value < baseline / 2
