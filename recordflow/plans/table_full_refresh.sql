SELECT * EXCLUDE (snapshot_date)
FROM movie_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM movie_snapshots)
