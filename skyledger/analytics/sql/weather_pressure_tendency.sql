WITH points AS (
    SELECT city, loaded_time, max(pressure) AS pressure
    FROM weather_history
    WHERE city IS NOT NULL AND loaded_time IS NOT NULL AND pressure IS NOT NULL
    GROUP BY ALL
)
SELECT p.city, p.loaded_time, p.pressure, max(e.loaded_time) AS earlier_time,
    arg_max(e.pressure, e.loaded_time) AS earlier_pressure,
    p.pressure::BIGINT - earlier_pressure AS change_hpa
FROM points p
LEFT JOIN points e ON e.city = p.city
    AND e.loaded_time BETWEEN p.loaded_time - INTERVAL 4 HOUR AND p.loaded_time - INTERVAL 3 HOUR
GROUP BY p.city, p.loaded_time, p.pressure
