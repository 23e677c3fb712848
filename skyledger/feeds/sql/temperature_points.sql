-- One temperature per sensor and time.
SELECT sensor_id, timestamp, max(temp_celsius) AS temp_celsius
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND temp_celsius IS NOT NULL
GROUP BY ALL
