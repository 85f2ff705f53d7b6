SELECT index_name, count(doc_id) > 0 AS readable, count(doc_id) AS documents,
    max(indexed_at) AS last_indexed_at
FROM index_docs
FULL JOIN (
    SELECT unnest(['movies_batch', 'movies_stream', 'movies_archive']) AS index_name
) USING (index_name)
GROUP BY index_name
