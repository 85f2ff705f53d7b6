-- uses: valid_messages
SELECT DISTINCT title, image, year, rating, vote_count, plot, decade FROM valid_messages
