-- Each city's mean plausible temperature per clock hour.
SELECT city, date_trunc('hour', loaded_time) AS hour_start, avg(temperature) AS mean_temperature
FROM weather_history
WHERE city IS NOT NULL AND loaded_time IS NOT NULL AND temperature BETWEEN 180 AND 340
GROUP BY ALL
