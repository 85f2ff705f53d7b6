SELECT * FROM (
    VALUES
        (1, 'title', 'null or empty titles'),
        (2, 'rating', 'invalid ratings'),
        (3, 'year', 'invalid years'),
        (4, 'vote_count', 'invalid vote counts'),
        (5, 'image', 'invalid image URLs'),
        (6, 'plot', 'very short plot descriptions')
) AS rules (rule_no, rule, complaint)
