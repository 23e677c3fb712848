SELECT m.* EXCLUDE (msg_partition, msg_offset, msg_time)
FROM @usable_messages m
ANTI JOIN weather_history h ON m.city = h.city AND m.loaded_time = h.loaded_time
QUALIFY row_number() OVER (
    PARTITION BY m.city, m.loaded_time ORDER BY msg_time, msg_partition, msg_offset
) = 1
