WITH members AS (
    SELECT msg_time, member.key AS field_name, member.type
    FROM @message_objects, json_each(doc) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_partition, msg_offset, member.key)
)
SELECT field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
        WHEN type = 'DOUBLE' THEN 'decimal'
        ELSE lower(type)
    END AS json_type,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    field_name IN (
        'location_timestamp', 'city', 'latitude', 'longitude', 'temperature', 'humidity',
        'pressure', 'wind_speed', 'weather_description'
    ) AS declared
FROM members
GROUP BY ALL
