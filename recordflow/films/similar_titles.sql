-- DuckDB's levenshtein counts bytes, so one edit is stated by what lies before and after it.
WITH films AS (
    SELECT DISTINCT title, year, translate(
        regexp_replace(trim(title, ' '), ' +', ' ', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS plain
    FROM movies
    WHERE year IS NOT NULL AND length(plain) >= 5
)
SELECT DISTINCT a.year, least(a.title, b.title) AS title_a, greatest(a.title, b.title) AS title_b,
    (a.plain <> b.plain)::INT AS distance
FROM films AS a
JOIN films AS b
    ON a.year = b.year AND a.title <> b.title AND length(a.plain) - length(b.plain) IN (0, 1)
WHERE list_bool_or([
    starts_with(b.plain, a.plain[:place - 1]) AND ends_with(b.plain, a.plain[place + 1:])
    FOR place IN generate_series(1, length(a.plain))
])
