SELECT msg_partition, msg_offset,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN list_count([latitude, longitude, temperature, humidity, pressure, wind_speed])
            < list_count(
                doc ->> ['latitude', 'longitude', 'temperature', 'humidity', 'pressure', 'wind_speed']
            ) THEN 'bad_type'
        WHEN coalesce(trim(city, ' '), '') = '' THEN 'no_city'
        WHEN loaded_time IS NULL THEN 'bad_time'
    END AS reason,
    coalesce(octet_length(value), 0) AS size_bytes
FROM @message_objects JOIN @decoded_messages USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
