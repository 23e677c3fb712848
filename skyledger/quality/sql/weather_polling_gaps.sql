SELECT city, loaded_time AS last_before,
    lead(loaded_time) OVER (PARTITION BY city ORDER BY loaded_time) AS first_after,
    (epoch_us(first_after) - epoch_us(loaded_time)) // 1000000 AS gap_seconds
FROM weather_history
WHERE city IS NOT NULL AND loaded_time IS NOT NULL
QUALIFY first_after > loaded_time + INTERVAL 1 HOUR
