-- uses: snapshot_calendar
SELECT *
FROM movie_snapshots JOIN snapshot_calendar USING (snapshot_date)
WHERE title <> '' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, title, year
    ORDER BY vote_count DESC NULLS LAST, rating DESC NULLS LAST,
        image DESC NULLS LAST, plot DESC NULLS LAST
) = 1
