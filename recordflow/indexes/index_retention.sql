-- uses: decoded_documents
SELECT doc_id, index_name, indexed_at, body
FROM decoded_documents
QUALIFY indexed_at < max(indexed_at) OVER (PARTITION BY index_name) - INTERVAL 14 DAY
    AND NOT coalesce(
        title <> '' AND year IS NOT NULL AND row_number() OVER (
            PARTITION BY index_name, title, year ORDER BY indexed_at DESC, doc_id DESC
        ) = 1,
        false
    )
