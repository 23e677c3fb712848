WITH observed AS (
    SELECT 'weather' AS source, city AS site, loaded_time::DATE AS day, count(*) AS input_rows,
        min(temperature - 273.15) FILTER (temperature BETWEEN 180 AND 340) AS min_celsius,
        max(temperature - 273.15) FILTER (temperature BETWEEN 180 AND 340) AS max_celsius,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
    FROM weather_history
    GROUP BY ALL
    UNION ALL
    SELECT 'sensor', sensor_id, timestamp::DATE, count(*),
        min(temp_celsius) FILTER (temp_celsius BETWEEN -10 AND 60),
        max(temp_celsius) FILTER (temp_celsius BETWEEN -10 AND 60),
        avg(humidity_percent) FILTER (humidity_percent BETWEEN 0 AND 100)
    FROM sensor_readings
    GROUP BY ALL
    UNION ALL
    SELECT 'station', station_id, day, input_rows,
        CASE WHEN min_temp BETWEEN -10 AND 45 THEN min_temp END,
        CASE WHEN max_temp BETWEEN -10 AND 45 THEN max_temp END,
        CASE WHEN avg_humidity BETWEEN 0 AND 100 THEN avg_humidity END
    FROM @daily_reports
)
SELECT * FROM observed WHERE site IS NOT NULL AND day IS NOT NULL
