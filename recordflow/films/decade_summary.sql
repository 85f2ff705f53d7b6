-- uses: rated_films
SELECT decade, band, count(*) AS films, sum(vote_count)::BIGINT AS votes,
    avg(rating) AS mean_rating, sum(rating * vote_count) / nullif(votes, 0) AS weighted_rating
FROM rated_films
GROUP BY CUBE (decade, band)
HAVING count(*) > 0
