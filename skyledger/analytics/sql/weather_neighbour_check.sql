WITH hourly AS (FROM @hourly_temperatures)
SELECT own.city, own.hour_start, own.mean_temperature,
    count(*) - 1 AS neighbours,
    sum(other.mean_temperature / greatest(1, distance_km)) FILTER (other.city != own.city)
        / sum(1 / greatest(1, distance_km)) FILTER (other.city != own.city) AS estimate,
    coalesce(abs(own.mean_temperature - estimate) > 3.0001, false) AS suspect
FROM hourly own
JOIN @city_distances d ON d.city = own.city AND distance_km <= 100
JOIN hourly other ON other.city = d.neighbour AND other.hour_start = own.hour_start
GROUP BY own.city, own.hour_start, own.mean_temperature
