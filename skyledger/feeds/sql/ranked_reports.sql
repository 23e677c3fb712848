-- The source's reports, numbered so that of any group of them the least number is current.
SELECT *, date::DATE AS day, row_number() OVER (
    ORDER BY loaded_time DESC, min_temp DESC, max_temp DESC, avg_humidity DESC,
        precipitation_mm DESC
) AS precedence
FROM station_data
