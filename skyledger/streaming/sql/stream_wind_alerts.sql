WITH points AS (
    SELECT city, loaded_time, max(wind_speed) AS speed
    FROM @usable_messages
    WHERE wind_speed IS NOT NULL
    GROUP BY ALL
), windy AS (
    SELECT *, min(loaded_time) FILTER (speed < 10) OVER (
        PARTITION BY city ORDER BY loaded_time DESC
    ) AS closed_at
    FROM points
    QUALIFY speed >= 10
), alerting AS (
    SELECT * FROM windy
    QUALIFY max(speed) OVER (PARTITION BY city, closed_at ORDER BY loaded_time) >= 14
)
SELECT city, min(loaded_time) AS opened_at, closed_at, count(*) AS points,
    max(speed) AS peak_wind_speed
FROM alerting
GROUP BY city, closed_at
