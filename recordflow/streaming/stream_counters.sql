-- uses: judged_messages
SELECT metric, 'spark_stream_job' AS job, 'counter' AS type,
    (SELECT count(*) FROM judged_messages WHERE (reasons = '') = counts_valid)::DOUBLE AS value
FROM (
    VALUES ('valid_rows_processed', true), ('invalid_rows_processed', false)
) AS counters (metric, counts_valid)
