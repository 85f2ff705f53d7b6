-- uses: decoded_documents, checked(decoded_documents)
SELECT doc_id, index_name, if(passes, 'fix_decade', 'drop') AS action, decade AS old_decade,
    if(passes, year // 10 * 10, NULL) AS new_decade
FROM (
    SELECT *, if(
        index_name = 'movies_stream',
        title IS DISTINCT FROM '' AND image <> '' AND plot <> ''
            AND year BETWEEN 1900 AND 2025 AND rating BETWEEN 1 AND 10 AND vote_count >= 0,
        broken = []
    ) AS passes
    FROM checked_decoded_documents
)
WHERE passes IS NOT TRUE OR decade IS DISTINCT FROM year // 10 * 10
