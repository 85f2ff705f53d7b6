-- uses: judged_messages
SELECT message_id, value, title, image, year, rating, vote_count, plot, decade, reasons
FROM judged_messages
WHERE reasons <> ''
