WITH members AS (
    SELECT doc_id, member.key, member.type, member.value ->> '$' AS text
    FROM index_docs, json_each(CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END) AS member
    QUALIFY row_number() OVER (PARTITION BY doc_id, member.key ORDER BY member.id DESC) = 1
)
SELECT *
FROM index_docs
LEFT JOIN (
    SELECT doc_id,
        max(text) FILTER (key = 'title') AS title,
        max(text) FILTER (key = 'image') AS image,
        max(try_cast(text AS INT)) FILTER (key = 'year' AND type LIKE '%BIGINT') AS year,
        max(try_cast(text AS DOUBLE))
            FILTER (key = 'rating' AND (type <> 'VARCHAR' OR text = 'NaN')) AS rating,
        max(try_cast(text AS INT))
            FILTER (key = 'vote_count' AND type LIKE '%BIGINT') AS vote_count,
        max(text) FILTER (key = 'plot') AS plot,
        max(try_cast(text AS INT)) FILTER (key = 'decade' AND type LIKE '%BIGINT') AS decade
    FROM members
    GROUP BY doc_id
) USING (doc_id)
