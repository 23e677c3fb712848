-- The last plausible precipitation of each station and day.
SELECT station_id, date::DATE AS day,
    first(precipitation_mm ORDER BY loaded_time DESC, precipitation_mm DESC) AS precipitation_mm
FROM station_data
WHERE station_id IS NOT NULL AND date IS NOT NULL AND precipitation_mm BETWEEN 0 AND 20
GROUP BY ALL
