SELECT msg_partition, msg_offset, city, loaded_time,
    max(loaded_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(loaded_time)) // 1000000 AS late_seconds
FROM @decoded_messages
QUALIFY loaded_time < newest_before - INTERVAL 10 MINUTE
