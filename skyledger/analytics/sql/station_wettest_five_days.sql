WITH series AS (FROM @daily_precipitation), periods AS (
    SELECT own.station_id, own.day, sum(other.precipitation_mm) AS total
    FROM series own
    JOIN series other ON own.station_id = other.station_id AND own.day - other.day BETWEEN 0 AND 4
    GROUP BY ALL
    HAVING count(*) = 5
)
SELECT station_id, year(day)::INT AS year, count(*) AS periods,
    first(day ORDER BY round(total, 6) DESC, day) AS last_day, max(total) AS total_mm
FROM periods
GROUP BY ALL
