-- Each message's place in the log and its weather record; what cannot be read is null.
WITH fields AS (
    SELECT msg_partition, msg_offset, msg_time,
        doc ->> 'location_timestamp' AS location_timestamp,
        doc ->> 'city' AS city,
        try_cast((doc -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((doc -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
        try_cast((doc -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
        try_cast(regexp_extract((doc -> 'humidity')::VARCHAR, '^-?\d+$') AS INT) AS humidity,
        try_cast(regexp_extract((doc -> 'pressure')::VARCHAR, '^-?\d+$') AS INT) AS pressure,
        try_cast((doc -> 'wind_speed')::VARCHAR AS DOUBLE) AS wind_speed,
        doc ->> 'weather_description' AS weather_description
    FROM @message_objects
), split AS (
    SELECT *, regexp_extract(
        location_timestamp,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM fields
)
SELECT * EXCLUDE (part),
    try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
        if(part.sign = '-', -1, 1)
        * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0
    )) AS loaded_time
FROM split
