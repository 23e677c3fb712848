WITH plausible AS (
    SELECT date_trunc('second', timestamp) AS second,
        regexp_extract(sensor_id, '^ *(?:[Ss][Ee][Nn][Ss][Oo][Rr]_)?([0-9]+) *$', 1) AS digits,
        nullif(lower(trim(location, ' ')), '') AS place,
        if(temp_celsius BETWEEN -10 AND 60, temp_celsius, NULL) AS t,
        if(humidity_percent BETWEEN 0 AND 100, humidity_percent, NULL) AS h,
        if(rain_mm BETWEEN 200 AND 2000, rain_mm, NULL) AS r
    FROM sensor_readings
    WHERE year(timestamp) > 2000
)
SELECT second AS timestamp, 'Sensor_' || digits AS device_id, min(place) AS place,
    max(t) AS temp_celsius, max(h) AS humidity_percent, max(r) AS rain_mm, count(*) AS copies,
    greatest(count(DISTINCT t), count(DISTINCT h), count(DISTINCT r)) > 1 AS disputed
FROM plausible
WHERE digits != ''
GROUP BY second, digits
