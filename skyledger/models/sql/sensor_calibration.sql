WITH pairs AS (
    SELECT sensor_id, celsius AS x, mean_temperature - 273.15 AS y
    FROM @hourly_sensor_means s
    JOIN @hourly_temperatures w ON s.location = w.city AND s.hour_start = w.hour_start
), lines AS (
    SELECT sensor_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING count(*) >= 12 AND stddev_pop(x) > 0.1
)
SELECT sensor_id, count(*) AS pairs, slope, intercept,
    sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM pairs JOIN lines USING (sensor_id)
GROUP BY ALL
