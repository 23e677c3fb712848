SELECT sensor_id, timestamp, temp_celsius,
    count(plausible) OVER recent AS baseline_points,
    avg(plausible) OVER recent AS baseline_mean,
    (temp_celsius - baseline_mean) / greatest(0.5, stddev_samp(plausible) OVER recent) AS score
FROM (
    SELECT *, CASE WHEN temp_celsius BETWEEN -10 AND 60 THEN temp_celsius END AS plausible
    FROM @temperature_points
)
WINDOW recent AS (
    PARTITION BY sensor_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW
)
QUALIFY baseline_points >= 10 AND abs(score) > 4.0001
