-- The records of {rows}, each with the list of batch rules that it breaks.
SELECT *,
    list_filter([
        if(title <> '', NULL, 'title'),
        if(rating BETWEEN 0 AND 10 AND NOT isnan(rating), NULL, 'rating'),
        if(year BETWEEN 1900 AND 2025, NULL, 'year'),
        if(vote_count >= 0, NULL, 'vote_count'),
        if(NOT starts_with(image, 'http'), 'image', NULL),
        if(regexp_full_match(
            plot, '[^\n\r\x{85}\x{2028}\x{2029}]{0,9}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'
        ), 'plot', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
FROM {rows}
