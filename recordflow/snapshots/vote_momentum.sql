WITH daily AS (
    SELECT snapshot_date, title, year, max(vote_count) AS votes
    FROM movie_snapshots
    WHERE title <> '' AND year IS NOT NULL AND vote_count >= 0
    GROUP BY ALL
)
SELECT today.*,
    min(base.snapshot_date) AS base_date,
    today.votes::BIGINT - arg_min(base.votes, base.snapshot_date) AS vote_gain,
    vote_gain / (today.snapshot_date - base_date) AS votes_per_day
FROM daily AS today
LEFT JOIN daily AS base
    ON base.title = today.title AND base.year = today.year
    AND today.snapshot_date - base.snapshot_date BETWEEN 1 AND 7
GROUP BY today.snapshot_date, today.title, today.year, today.votes
