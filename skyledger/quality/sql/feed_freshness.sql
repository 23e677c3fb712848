WITH sightings AS (
    SELECT 'weather' AS source, city AS site, loaded_time AS seen FROM weather_history
    UNION ALL SELECT 'station', station_id, loaded_time FROM station_data
    UNION ALL SELECT 'sensor', sensor_id, timestamp FROM sensor_readings
), sites AS (
    SELECT source, site, max(seen) AS last_seen
    FROM sightings
    WHERE site IS NOT NULL AND seen IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (epoch_us(max(last_seen) OVER (PARTITION BY source)) - epoch_us(last_seen)) // 1000000
        AS silent_seconds,
    silent_seconds > if(source = 'station', 172800, 3600) AS stale
FROM sites
