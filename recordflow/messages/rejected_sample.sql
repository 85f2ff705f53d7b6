-- uses: judged_messages
SELECT (row_number() OVER (ORDER BY rating DESC, message_id))::INT AS position,
    message_id, title, image, year, rating, vote_count, plot, decade,
    count(*) OVER () AS invalid_total
FROM judged_messages
WHERE reasons <> ''
QUALIFY position <= 20
