-- uses: checked(movie_snapshots)
SELECT *, year // 10 * 10 AS decade
FROM movie_snapshots
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM checked_movie_snapshots WHERE broken <> [])
