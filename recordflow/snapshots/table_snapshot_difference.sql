-- uses: table_full_refresh
SELECT 'added' AS side, * FROM (FROM movies EXCEPT ALL FROM table_full_refresh)
UNION ALL
SELECT 'removed', * FROM (FROM table_full_refresh EXCEPT ALL FROM movies)
