WITH cells (table_name, column_name, passes) AS (
    SELECT 'customer', 'c_name', list(c_name <> '') FROM customer
    UNION ALL
    SELECT 'customer', 'c_acctbal', list(c_acctbal >= 0 AND NOT isnan(c_acctbal)) FROM customer
    UNION ALL
    SELECT 'lineitem', 'l_returnflag', list(l_returnflag <> '') FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'l_quantity', list(l_quantity BETWEEN 1 AND 50 AND NOT isnan(l_quantity))
    FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'l_discount', list(l_discount BETWEEN 0 AND 0.08 AND NOT isnan(l_discount))
    FROM lineitem
    UNION ALL
    SELECT 'pages', 'url', list(url IS NULL OR starts_with(url, 'http')) FROM pages
    UNION ALL
    SELECT 'documents', 'text', list(text IS NULL OR NOT regexp_full_match(
        text, '[^\n\r\x{85}\x{2028}\x{2029}]{0,9}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'
    )) FROM documents
)
SELECT table_name, column_name,
    coalesce(len(passes), 0) AS total_rows,
    coalesce(len(list_filter(passes, lambda passed: passed IS NOT TRUE)), 0) AS failing_rows,
    bool_and(failing_rows = 0) OVER (PARTITION BY table_name) AS table_passed
FROM cells
