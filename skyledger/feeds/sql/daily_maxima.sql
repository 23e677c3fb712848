-- The last plausible maximum temperature of each station and day.
SELECT station_id, date::DATE AS day,
    first(max_temp ORDER BY loaded_time DESC, max_temp DESC) AS max_temp
FROM station_data
WHERE station_id IS NOT NULL AND date IS NOT NULL AND max_temp BETWEEN -9 AND 45
GROUP BY ALL
