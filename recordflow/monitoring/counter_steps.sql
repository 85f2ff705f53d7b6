-- uses: count_samples
SELECT *, lag(value) OVER (PARTITION BY instance, metric ORDER BY pushed_at, push_id) AS previous
FROM count_samples
WHERE job = 'spark_stream_job' AND metric IN ('valid_rows_processed', 'invalid_rows_processed')
