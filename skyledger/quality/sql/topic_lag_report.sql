WITH facts AS (
    SELECT msg_partition, date_trunc('hour', m.msg_time) AS hour_start, value,
        msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS hole,
        epoch_us(m.msg_time) - epoch_us(loaded_time) AS lag_us
    FROM weather_messages m JOIN @decoded_messages USING (msg_partition, msg_offset)
)
SELECT msg_partition, hour_start, count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    coalesce(sum(hole), 0)::BIGINT AS missing_offsets,
    count(lag_us) AS timed,
    list(lag_us ORDER BY lag_us)[(count(lag_us) + 1) // 2] AS median_lag_us,
    max(lag_us) AS max_lag_us
FROM facts
GROUP BY ALL
