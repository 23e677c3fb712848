SELECT city, time_bucket(INTERVAL 15 MINUTE, loaded_time) - to_minutes(15 * back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
    min(temperature) FILTER (temperature BETWEEN 180 AND 340) AS min_temperature,
    avg(temperature) FILTER (temperature BETWEEN 180 AND 340) AS mean_temperature,
    max(temperature) FILTER (temperature BETWEEN 180 AND 340) AS max_temperature,
    max(wind_speed) AS max_wind_speed
FROM @usable_messages, generate_series(0, 3) windows (back)
GROUP BY city, window_start
