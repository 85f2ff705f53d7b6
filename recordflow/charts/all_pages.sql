SELECT 'chart_pages' AS origin, page_id, url, html FROM chart_pages
UNION ALL
SELECT 'pages', page_id, url, html FROM pages
