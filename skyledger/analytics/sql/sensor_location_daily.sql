SELECT lower(trim(location, ' ')) AS place, (timestamp + INTERVAL 330 MINUTE)::DATE AS day,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    min(temp_celsius) FILTER (temp_celsius BETWEEN -10 AND 60) AS min_temp,
    median(temp_celsius) FILTER (temp_celsius BETWEEN -10 AND 60) AS median_temp,
    max(temp_celsius) FILTER (temp_celsius BETWEEN -10 AND 60) AS max_temp,
    avg(humidity_percent) FILTER (humidity_percent BETWEEN 0 AND 100) AS mean_humidity
FROM (SELECT DISTINCT * FROM sensor_readings WHERE timestamp IS NOT NULL)
GROUP BY ALL
