-- Each sensor's mean plausible temperature per location and clock hour.
SELECT sensor_id, location, date_trunc('hour', timestamp) AS hour_start, avg(temp_celsius) AS celsius
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND location IS NOT NULL AND timestamp IS NOT NULL
    AND temp_celsius BETWEEN -10 AND 60
GROUP BY ALL
