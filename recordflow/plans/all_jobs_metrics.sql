-- uses: page_records, judged_messages, checked(movies)
SELECT job, metric, type, help, value::DOUBLE AS value
FROM (
    VALUES
        ('scraper', 'scraped_records_total', 'gauge', 'Records taken from chart pages',
            (SELECT count(*) FROM page_records)),
        ('spark_stream_job', 'valid_rows_processed', 'counter', 'Messages that the stream indexed',
            (SELECT count(*) FROM judged_messages WHERE reasons = '')),
        ('spark_stream_job', 'invalid_rows_processed', 'counter',
            'Messages that the stream set aside',
            (SELECT count(*) FROM judged_messages WHERE reasons <> '')),
        ('batch_and_stream_metrics_collector', 'spark_batch_success', 'gauge',
            '1 if the last batch passed its gate',
            (SELECT (count(*) = 0)::BIGINT FROM checked_movies WHERE broken <> [])),
        ('batch_and_stream_metrics_collector', 'stream_valid_rows_total', 'gauge',
            'Size of the stream index',
            (SELECT count(*) FROM judged_messages WHERE reasons = '')
                + (SELECT count(*) FROM index_docs WHERE index_name = 'movies_stream'))
) AS metrics (job, metric, type, help, value)
