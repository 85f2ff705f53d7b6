-- uses: checked(movie_snapshots)
SELECT snapshot_date,
    count(*) AS rows_read,
    count(*) FILTER (broken <> []) AS bad_rows,
    if(bad_rows = 0, 'indexed', 'held_back') AS status,
    if(bad_rows = 0, rows_read, 0) AS docs_indexed
FROM checked_movie_snapshots
GROUP BY snapshot_date
