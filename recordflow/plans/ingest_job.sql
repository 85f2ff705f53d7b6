-- uses: page_records
SELECT title, image, year, rating, vote_count, plot FROM page_records
