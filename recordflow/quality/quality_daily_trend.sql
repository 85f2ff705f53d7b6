-- uses: checked(movie_snapshots), batch_rules
SELECT *, failing_rows / total_rows AS failing_share,
    lag(failing_rows) OVER (PARTITION BY rule ORDER BY snapshot_date) AS previous_failing,
    CASE
        WHEN failing_rows > 0 THEN if(previous_failing > 0, 'failing', 'broke')
        ELSE if(previous_failing > 0, 'recovered', 'clean')
    END AS state
FROM (
    SELECT snapshot_date, rule, count(*) AS total_rows,
        count(*) FILTER (list_contains(broken, rule)) AS failing_rows
    FROM checked_movie_snapshots, batch_rules
    GROUP BY ALL
)
