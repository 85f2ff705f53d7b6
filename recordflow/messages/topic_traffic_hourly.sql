SELECT date_trunc('hour', received_at) AS hour_start, log_partition,
    count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
    avg(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS mean_delay_seconds,
    max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM movie_messages
GROUP BY hour_start, log_partition
