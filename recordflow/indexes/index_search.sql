-- uses: decoded_documents
WITH corpus AS (
    SELECT title, year, doc_id, regexp_extract_all(plot, '[\p{L}\p{Nd}]+') AS words
    FROM decoded_documents
    WHERE title <> '' AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, year ORDER BY indexed_at DESC, doc_id DESC) = 1
        AND len(words) > 0
), postings AS (
    SELECT *, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT title, year, doc_id, len(words) AS size, lower(unnest(words)) AS term FROM corpus)
    GROUP BY title, year, doc_id, size, term
), wanted AS (
    SELECT search, unnest(string_split(search, ' ')) AS term
    FROM unnest(['detective murder', 'war', 'family secret journey', 'love letter']) AS s (search)
), scored AS (
    SELECT search, title, year, doc_id, sum(
        ln(1 + (total - holders + 0.5) / (holders + 0.5))
        * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
    FROM wanted JOIN postings USING (term),
        (SELECT count(*) AS total, avg(len(words)) AS mean_size FROM corpus)
    GROUP BY ALL
)
SELECT search,
    (row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, title, year))::INT
        AS rank,
    title, year, doc_id, score
FROM scored
QUALIFY rank <= 10
