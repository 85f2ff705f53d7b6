-- uses: page_records
SELECT page_id, url, title, image, year, rating, vote_count, plot FROM page_records
EXCEPT
SELECT next_page, url, title, image, year, rating, vote_count, plot FROM page_records
