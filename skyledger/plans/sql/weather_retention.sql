SELECT city, 'raw' AS tier, loaded_time AS period_start, 1::BIGINT AS records,
    temperature AS min_temperature, temperature AS mean_temperature, temperature AS max_temperature,
    humidity::DOUBLE AS mean_humidity, pressure::DOUBLE AS mean_pressure,
    wind_speed AS max_wind_speed
FROM weather_history
WHERE city IS NOT NULL AND loaded_time >= '2025-06-13'
UNION ALL
SELECT city, 'hourly', date_trunc('hour', loaded_time), count(*), min(temperature),
    avg(temperature), max(temperature), avg(humidity), avg(pressure), max(wind_speed)
FROM weather_history
WHERE city IS NOT NULL AND loaded_time < '2025-06-13'
GROUP BY ALL
