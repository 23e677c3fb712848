WITH steps AS (
    SELECT sensor_id, timestamp,
        max(rain_mm) - lag(max(rain_mm)) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS step
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND rain_mm BETWEEN 200 AND 2000
    GROUP BY sensor_id, timestamp
)
SELECT sensor_id, (timestamp + INTERVAL 330 MINUTE)::DATE AS day, count(*) AS points,
    coalesce(sum(step) FILTER (step > 0), 0) AS rainfall_mm, count(*) FILTER (step < 0) AS emptied
FROM steps
GROUP BY ALL
