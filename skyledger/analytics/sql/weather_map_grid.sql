WITH newest AS (
    SELECT * FROM weather_history
    WHERE city IS NOT NULL AND loaded_time IS NOT NULL AND abs(latitude) <= 90
        AND abs(longitude) <= 180 AND temperature BETWEEN 180 AND 340
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY loaded_time DESC, temperature DESC, latitude DESC, longitude DESC
    ) = 1
)
SELECT cell_degrees,
    (floor(latitude / cell_degrees) * cell_degrees)::INT AS cell_south,
    (floor(longitude / cell_degrees) * cell_degrees)::INT AS cell_west,
    count(*) AS cities, avg(latitude) AS lat, avg(longitude) AS lon,
    avg(temperature) AS mean_temperature,
    first(city ORDER BY temperature DESC, city) AS warmest_city
FROM newest, (VALUES (1), (4), (16)) levels (cell_degrees)
GROUP BY ALL
