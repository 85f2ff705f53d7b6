-- uses: decoded_documents
SELECT doc_id, index_name, indexed_at, body,
    count(*) OVER duplicates AS copies, max(indexed_at) OVER duplicates AS last_indexed_at
FROM decoded_documents
WINDOW duplicates AS (PARTITION BY index_name, title, image, year, rating, vote_count, plot)
QUALIFY row_number() OVER (duplicates ORDER BY indexed_at, doc_id) = 1
