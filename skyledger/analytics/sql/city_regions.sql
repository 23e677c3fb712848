WITH RECURSIVE links AS (
    SELECT city, neighbour FROM @city_distances WHERE distance_km <= 100
), reachable AS (
    FROM links
    UNION
    SELECT r.city, l.neighbour FROM reachable r JOIN links l ON l.city = r.neighbour
)
SELECT city, min(neighbour) AS region, count(*) AS region_cities,
    (SELECT count(*) - 1 FROM links WHERE links.city = reachable.city) AS links
FROM reachable
GROUP BY city
