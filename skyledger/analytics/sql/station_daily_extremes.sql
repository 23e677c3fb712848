WITH reports AS (FROM @daily_reports), entries AS (
    SELECT day, 'hottest' AS category, station_id, max_temp AS reading
    FROM reports WHERE max_temp BETWEEN -9 AND 45
    UNION ALL
    SELECT day, 'coldest', station_id, min_temp FROM reports WHERE min_temp BETWEEN -10 AND 30
    UNION ALL
    SELECT day, 'wettest', station_id, precipitation_mm
    FROM reports WHERE precipitation_mm > 0 AND precipitation_mm <= 20
)
SELECT day, category,
    (row_number() OVER (
        PARTITION BY day, category ORDER BY if(category = 'coldest', reading, -reading), station_id
    ))::INT AS position,
    station_id, reading
FROM entries
QUALIFY position <= 5
