-- uses: good_pages, page_entries
SELECT * FROM good_pages JOIN page_entries USING (page_id)
