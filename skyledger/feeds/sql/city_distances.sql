-- The great-circle distance between any two cities that have a position, each to itself included.
WITH cities AS (
    SELECT city, radians(latitude) AS lat, radians(longitude) AS lon
    FROM weather_history
    WHERE city IS NOT NULL AND loaded_time IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY loaded_time DESC, latitude DESC, longitude DESC
    ) = 1
)
SELECT a.city, b.city AS neighbour, 2 * 6371 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
))) AS distance_km
FROM cities a, cities b
