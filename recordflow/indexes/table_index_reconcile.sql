-- uses: decoded_documents
SELECT title, year, coalesce(in_table, 0) AS table_rows,
    coalesce(in_batch, 0) AS batch_docs, coalesce(in_stream, 0) AS stream_docs,
    table_votes, index_votes,
    CASE
        WHEN table_rows = 0 THEN 'orphan'
        WHEN batch_docs + stream_docs = 0 THEN 'unindexed'
        WHEN batch_docs = 0 OR stream_docs = 0 THEN 'one_index'
        WHEN index_votes < table_votes THEN 'outdated'
        ELSE 'ok'
    END AS status
FROM (
    SELECT title, year, count(*) AS in_table, max(vote_count) AS table_votes
    FROM movies
    GROUP BY ALL
) FULL JOIN (
    SELECT title, year, max(vote_count) AS index_votes,
        count(*) FILTER (index_name = 'movies_batch') AS in_batch,
        count(*) FILTER (index_name = 'movies_stream') AS in_stream
    FROM decoded_documents
    WHERE index_name IN ('movies_batch', 'movies_stream')
    GROUP BY ALL
) USING (title, year)
WHERE title <> '' AND year IS NOT NULL
