-- uses: decoded_messages
SELECT message_id, title, image, year, rating, vote_count, plot FROM decoded_messages
