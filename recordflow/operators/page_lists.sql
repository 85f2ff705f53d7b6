-- The list of entries in the data block of each row of {rows}, or why there is none.
SELECT *,
    regexp_extract_all(
        html,
        '(?s)<(?i:script)[^>]*\s(?i:id)\s*=\s*["'']__NEXT_DATA__["''][^>]*>(.*?)</(?i:script)\s*>',
        1
    )[1] AS block,
    (if(json_valid(block), block, NULL) -> '$.props.pageProps.pageData.chartTitles.edges') AS edges,
    CASE
        WHEN html IS NULL OR html = '' THEN 'no_html'
        WHEN block IS NULL THEN 'no_block'
        WHEN NOT json_valid(block) THEN 'bad_json'
        WHEN json_type(edges) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
    END AS unlisted
FROM {rows}
