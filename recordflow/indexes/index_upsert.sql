-- uses: decoded_documents, valid_messages
WITH target AS (
    SELECT title, image, year, try_cast(rating AS FLOAT) AS rating, vote_count, plot,
        year // 10 * 10 AS decade, indexed_at AS as_of, true AS stored
    FROM decoded_documents
    WHERE index_name = 'movies_stream' AND title <> '' AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY indexed_at DESC, doc_id DESC) = 1
), incoming AS (
    SELECT title, image, year, rating, vote_count, plot, decade, sent_at, false
    FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT * EXCLUDE (stored),
    CASE WHEN stored THEN 'kept' WHEN count(*) OVER film = 2 THEN 'updated' ELSE 'inserted' END
        AS action
FROM (FROM target UNION ALL FROM incoming)
WINDOW film AS (PARTITION BY title, year)
QUALIFY row_number() OVER (film ORDER BY as_of DESC, stored DESC) = 1
