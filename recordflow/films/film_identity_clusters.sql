WITH RECURSIVE posters AS (
    SELECT DISTINCT {'title': title, 'year': year} AS listing, image, translate(
        regexp_replace(trim(title, ' '), ' +', ' ', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS plain
    FROM (FROM movies UNION ALL BY NAME FROM movie_snapshots)
    WHERE year IS NOT NULL AND trim(title, ' ') <> '' AND title <> 'Unknown'
), genuine AS (
    SELECT listing, image
    FROM posters
    WHERE image <> ''
    QUALIFY count(*) OVER (PARTITION BY image) <= 5
), links (one, other) AS (
    SELECT a.listing, b.listing
    FROM posters AS a JOIN posters AS b ON a.plain = b.plain AND a.listing.year = b.listing.year
    UNION
    SELECT a.listing, b.listing FROM genuine AS a JOIN genuine AS b USING (image)
), reached (one, other) AS (
    FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT one.title AS title, one.year AS year,
    min(other).title AS cluster_title, min(other).year AS cluster_year, count(*) AS cluster_size
FROM reached
GROUP BY one
