WITH sensed AS (
    SELECT lower(trim(location, ' ')) AS place,
        time_bucket(INTERVAL 30 MINUTE, timestamp) AS window_start,
        count(*) AS readings, avg(temp_celsius) AS sensor_celsius
    FROM @landed_readings
    WHERE location IS NOT NULL AND timestamp IS NOT NULL AND temp_celsius BETWEEN -10 AND 60
    GROUP BY ALL
), fed AS (
    SELECT lower(trim(city, ' ')) AS place,
        time_bucket(INTERVAL 30 MINUTE, loaded_time) AS window_start,
        count(*) AS messages, avg(temperature) - 273.15 AS feed_celsius
    FROM @usable_messages
    WHERE temperature BETWEEN 180 AND 340
    GROUP BY ALL
)
SELECT place, window_start, readings, coalesce(messages, 0) AS messages, sensor_celsius, feed_celsius
FROM sensed LEFT JOIN fed USING (place, window_start)
