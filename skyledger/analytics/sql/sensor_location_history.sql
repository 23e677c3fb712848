WITH points AS (
    SELECT sensor_id, timestamp, min(lower(trim(location, ' '))) AS place
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND trim(location, ' ') != ''
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY sensor_id, place ORDER BY timestamp) AS stay
    FROM points
)
SELECT sensor_id, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY sensor_id ORDER BY min(timestamp)) AS valid_to,
    place, count(*) AS points
FROM numbered
GROUP BY sensor_id, place, stay
