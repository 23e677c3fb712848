WITH records AS (
    SELECT DISTINCT *, (loaded_time + INTERVAL 330 MINUTE)::DATE AS day,
        nullif(lower(trim(weather_description, ' ')), '') AS sky,
        CASE WHEN temperature BETWEEN 180 AND 340 THEN temperature END AS kelvin
    FROM weather_history
    WHERE city IS NOT NULL AND loaded_time IS NOT NULL
)
SELECT city, day, count(*) AS records, min(kelvin) AS min_temperature,
    avg(kelvin) AS mean_temperature, max(kelvin) AS max_temperature,
    avg(pressure) AS mean_pressure, max(wind_speed) AS max_wind_speed,
    first(sky ORDER BY votes DESC, sky) AS prevailing
FROM (SELECT *, count(sky) OVER (PARTITION BY city, day, sky) AS votes FROM records)
GROUP BY ALL
