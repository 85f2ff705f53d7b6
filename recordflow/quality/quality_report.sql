-- uses: checked(movies), batch_rules
SELECT rule, rule_no,
    count(*) FILTER (list_contains(broken, rule)) AS failing_rows,
    count(*) FILTER (broken = [rule]) AS only_rows,
    count(broken) AS total_rows,
    failing_rows = 0 AS passed
FROM batch_rules LEFT JOIN checked_movies ON true
GROUP BY rule, rule_no
