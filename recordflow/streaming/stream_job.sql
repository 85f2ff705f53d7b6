-- uses: valid_messages
SELECT title, image, year, rating, vote_count, plot, decade FROM valid_messages
