-- uses: entry_fields
SELECT page_id, position,
    max(text) FILTER (field = 'title') AS title,
    max(text) FILTER (field = 'image') AS image,
    (max(number) FILTER (field = 'year'))::INT AS year,
    max(number) FILTER (field = 'rating') AS rating,
    (max(number) FILTER (field = 'vote_count'))::INT AS vote_count,
    max(text) FILTER (field = 'plot') AS plot,
    count(fault) > 0 AS faulty
FROM entry_fields
GROUP BY page_id, position
