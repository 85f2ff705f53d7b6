SELECT snapshot_date,
    row_number() OVER (ORDER BY snapshot_date) AS day_no,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM movie_snapshots)
