-- uses: page_entries
SELECT * FROM page_entries
