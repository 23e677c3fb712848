SELECT l.* EXCLUDE (source_file), count(*) OVER same_key AS copies
FROM @landed_readings l
ANTI JOIN sensor_readings r
    ON l.sensor_id = r.sensor_id AND l.timestamp = date_trunc('second', r.timestamp)
WHERE l.sensor_id IS NOT NULL AND l.timestamp IS NOT NULL
WINDOW same_key AS (PARTITION BY l.sensor_id, l.timestamp)
QUALIFY row_number() OVER (
    same_key ORDER BY l.temp_celsius DESC, l.humidity_percent DESC, l.rain_mm DESC, l.location DESC
) = 1
