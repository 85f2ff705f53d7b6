-- uses: film_places, good_pages
SELECT page_id, title, year, url, old_position, new_position,
    CASE
        WHEN old_position IS NULL THEN 'entered'
        WHEN new_position IS NULL THEN 'left'
        WHEN new_position < old_position THEN 'up'
        ELSE 'down'
    END AS move
FROM (SELECT page_id, title, year, place AS new_position FROM film_places)
FULL JOIN (
    SELECT next_page AS page_id, title, year, place AS old_position FROM film_places
) USING (page_id, title, year)
JOIN good_pages USING (page_id)
WHERE previous_page IS NOT NULL AND old_position IS DISTINCT FROM new_position
