-- uses: daily_lead_rows
SELECT title, year,
    (row_number() OVER (PARTITION BY title, year ORDER BY min(snapshot_date)))::INT AS version_no,
    image, rating, plot,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY title, year, image, rating, plot ORDER BY snapshot_date
    ) AS run
    FROM daily_lead_rows
)
GROUP BY title, year, image, rating, plot, run
