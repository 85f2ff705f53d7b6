-- uses: good_pages
WITH pages_judged AS (
    SELECT *, page_id IN (SELECT page_id FROM good_pages) AS good FROM chart_pages
), chart_runs AS (
    SELECT url, floor(epoch(run_at) / 1800)::BIGINT AS slot, count(*) AS page_count,
        bool_or(good) AS succeeded,
        bool_and(attempt > 1) FILTER (good) AS rescued,
        max(fetched_at) FILTER (good) AS good_at
    FROM pages_judged
    GROUP BY ALL
)
SELECT url, sum(page_count)::BIGINT AS fetches, count(*) AS runs,
    count(*) FILTER (succeeded) AS good_runs,
    count(*) FILTER (rescued) AS rescued_runs,
    count(*) FILTER (NOT succeeded) AS failed_runs,
    max(slot) - min(slot) + 1 - count(*) AS missed_runs,
    max(good_at) AS last_good_at
FROM chart_runs
GROUP BY url
