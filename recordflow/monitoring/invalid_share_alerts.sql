-- uses: counter_throughput_hourly
SELECT instance, min(hour_start) AS alert_start, max(hour_start) + INTERVAL 1 HOUR AS alert_end,
    count(*)::INT AS hours, sum(valid_rows) AS valid_rows, sum(invalid_rows) AS invalid_rows,
    max(invalid_share) AS peak_share
FROM (
    SELECT *,
        epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY instance ORDER BY hour_start)
            AS run
    FROM counter_throughput_hourly
    WHERE 4 * invalid_rows > valid_rows
)
GROUP BY instance, run
