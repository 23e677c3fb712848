WITH marked AS (
    SELECT *, timestamp > INTERVAL 30 MINUTE
        + lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS opens
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS session
    FROM marked
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
    count(*) - count(temp_celsius) AS blank_readings
FROM numbered
GROUP BY sensor_id, session
