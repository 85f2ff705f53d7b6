-- uses: page_lists(chart_pages)
-- One row per entry and field: its text, its value if it is a number, and its fault if any.
WITH layout (field, parent, leaf, quoted_form) AS (
    VALUES
        ('title', '$.node.titleText', 'text', NULL),
        ('image', '$.node.primaryImage', 'url', NULL),
        ('year', '$.node.releaseYear', 'year', '-?[0-9]+'),
        ('rating', '$.node.ratingsSummary', 'aggregateRating', '-?[0-9]+(\.[0-9]+)?'),
        ('vote_count', '$.node.ratingsSummary', 'voteCount', '-?[0-9]+'),
        ('plot', '$.node.plot.plotText', 'plainText', NULL)
), entries AS (
    SELECT page_id, unnest(list) AS entry, generate_subscripts(list, 1)::INT AS position
    FROM (SELECT page_id, json_extract(edges, '$[*]') AS list FROM page_lists_chart_pages)
)
SELECT page_id, position, field,
    json_type(entry, parent || '.' || leaf) AS type,
    json_extract_string(entry, parent || '.' || leaf) AS text,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, quoted_form)
        THEN try_cast(text AS DOUBLE)
    END AS as_double,
    if(field = 'rating', as_double, try_cast(trunc(as_double) AS INT)) AS number,
    CASE
        WHEN json_type(entry, parent) IS DISTINCT FROM 'OBJECT' THEN 'missing_object'
        WHEN quoted_form IS NULL THEN NULL
        WHEN text IS NULL THEN 'missing_value'
        WHEN number IS NULL THEN 'bad_value'
    END AS fault
FROM entries, layout
