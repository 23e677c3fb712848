WITH points AS (
    SELECT sensor_id, timestamp, max(temp_celsius) AS value
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND temp_celsius BETWEEN -10 AND 60
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(timestamp) OVER series AS next_time, lead(value) OVER series AS next_value
    FROM points
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp)
    QUALIFY next_time <= timestamp + INTERVAL 60 MINUTE
)
SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, timestamp) + to_minutes(15 * step) AS grid_time,
    value + (next_value - value) * (epoch_us(grid_time) - epoch_us(timestamp))
        / (epoch_us(next_time) - epoch_us(timestamp)) AS temp_celsius,
    true AS interpolated
FROM gaps, generate_series(1, 4) steps (step)
WHERE grid_time < next_time
UNION ALL
SELECT *, false FROM points WHERE timestamp = time_bucket(INTERVAL 15 MINUTE, timestamp)
