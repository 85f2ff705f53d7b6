-- uses: judged_messages
SELECT log_partition,
    count(*) FILTER (reasons = '') AS indexed,
    count(*) FILTER (reasons <> '') AS quarantined,
    sum(if(reasons = '', vote_count, 0))::BIGINT AS vote_sum,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset
FROM judged_messages
GROUP BY log_partition
