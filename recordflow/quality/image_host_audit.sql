SELECT lower(regexp_extract(image, '^([A-Za-z]+)://', 1)) AS scheme,
    translate(
        regexp_extract(image, '^[A-Za-z]+://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host,
    count(*) AS row_count,
    count(DISTINCT image) AS distinct_images,
    count(*) FILTER (NOT starts_with(image, 'http')) AS failing_rows,
    count(DISTINCT image) FILTER (titles > 1) AS shared_images
FROM (
    SELECT image, count(DISTINCT nullif(title, '')) OVER (PARTITION BY image) AS titles
    FROM movies
    WHERE image IS NOT NULL
)
GROUP BY ALL
