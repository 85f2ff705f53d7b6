-- uses: checked(movies)
SELECT * EXCLUDE (broken),
    array_to_string(broken, ',') AS broken_rules, len(broken)::INT AS broken_count
FROM checked_movies
WHERE broken <> []
