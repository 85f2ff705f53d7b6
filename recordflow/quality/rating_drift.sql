WITH counts AS (
    SELECT snapshot_date, rating, count(*) AS n
    FROM movie_snapshots
    WHERE rating BETWEEN 0 AND 10 AND NOT isnan(rating)
    GROUP BY ALL
), shares AS (
    SELECT snapshot_date, x, sum(if(rating <= x, n, 0)) / sum(n) AS share
    FROM counts, (SELECT DISTINCT rating AS x FROM counts)
    GROUP BY ALL
), gaps AS (
    SELECT snapshot_date,
        abs(share - lag(share) OVER (PARTITION BY x ORDER BY snapshot_date)) AS gap
    FROM shares
)
SELECT snapshot_date, sum(n)::BIGINT AS rated_rows, sum(rating * n) / sum(n) AS mean_rating,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
    (SELECT max(gap) FROM gaps WHERE gaps.snapshot_date = counts.snapshot_date) AS distance
FROM counts
GROUP BY snapshot_date
