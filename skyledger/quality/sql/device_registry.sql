WITH ids AS (
    SELECT 'station' AS kind, 'S' AS prefix, station_id AS id, date AS seen,
        regexp_extract(station_id, '^ *[Ss]?([0-9]+) *$', 1) AS digits
    FROM station_data
    UNION ALL
    SELECT 'sensor', 'Sensor_', sensor_id, timestamp,
        regexp_extract(sensor_id, '^ *(?:[Ss][Ee][Nn][Ss][Oo][Rr]_)?([0-9]+) *$', 1)
    FROM sensor_readings
)
SELECT kind, prefix || nullif(digits, '') AS device_id, count(*) AS row_count,
    count(DISTINCT id) AS spellings, min(seen) AS first_seen, max(seen) AS last_seen
FROM ids
GROUP BY ALL
