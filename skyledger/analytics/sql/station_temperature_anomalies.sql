WITH series AS (FROM @daily_maxima)
SELECT own.station_id, own.day, own.max_temp, count(*) AS sample_days,
    count(*) FILTER (other.max_temp < own.max_temp) AS colder_days,
    CASE WHEN count(*) >= 5 THEN avg(other.max_temp) END AS normal,
    own.max_temp - normal AS anomaly
FROM series own
JOIN series other ON own.station_id = other.station_id
    AND abs(dayofyear(own.day) - dayofyear(other.day)) NOT BETWEEN 8 AND 358
GROUP BY own.station_id, own.day, own.max_temp
