WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY sensor_id, temp_celsius ORDER BY timestamp) AS run
    FROM @temperature_points
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS points,
    temp_celsius
FROM numbered
GROUP BY sensor_id, temp_celsius, run
HAVING points >= 6 AND ended_at >= started_at + INTERVAL 60 MINUTE
