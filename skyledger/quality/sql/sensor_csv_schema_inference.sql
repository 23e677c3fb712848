WITH columns (place, column_name) AS (
    VALUES (1, 'Sensor_id'), (2, 'location'), (3, 'timestamp'), (4, 'temp_celsius'),
        (5, 'humidity_percent'), (6, 'rain_mm')
)
SELECT file_name, column_name,
    CASE count(cells[place])
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (cells[place] SIMILAR TO '[+-]?\d+') THEN 'integer'
        WHEN count(numbers[place]) THEN 'double'
        WHEN count(times[place]) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cells[place]) AS filled_cells
FROM @landed_cells, columns
GROUP BY GROUPING SETS ((file_name, column_name), (column_name))
