SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY round(distance_km, 7), neighbour))::INT
        AS position,
    neighbour, distance_km
FROM @city_distances
WHERE city != neighbour AND distance_km <= 300
QUALIFY position <= 3
