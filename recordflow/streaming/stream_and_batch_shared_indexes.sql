-- uses: batch_resume_after_stop, valid_messages
SELECT snapshot_date, rows_read, bad_rows = 0 AS passed,
    (SELECT count(*) FROM index_docs WHERE index_name = 'movies_batch')
        + (sum(docs_indexed) OVER (ORDER BY snapshot_date))::BIGINT AS batch_docs,
    if(bad_rows = 0,
        (SELECT count(*) FROM index_docs WHERE index_name = 'movies_stream')
            + (SELECT count(*) FROM valid_messages WHERE epoch_us(received_at) < epoch_us(snapshot_date)),
        NULL) AS stream_valid_rows_total
FROM batch_resume_after_stop
