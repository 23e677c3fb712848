WITH points AS (
    SELECT city, loaded_time, min(lower(trim(weather_description, ' '))) AS sky
    FROM weather_history
    WHERE city IS NOT NULL AND loaded_time IS NOT NULL AND trim(weather_description, ' ') != ''
    GROUP BY ALL
), linked AS (
    SELECT *,
        lag(sky) OVER series = sky AND lag(loaded_time) OVER series >= loaded_time - INTERVAL 1 HOUR
            AS continues,
        CASE WHEN lead(loaded_time) OVER series <= loaded_time + INTERVAL 1 HOUR
            THEN lead(sky) OVER series
        END AS next_sky
    FROM points
    WINDOW series AS (PARTITION BY city ORDER BY loaded_time)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city ORDER BY loaded_time) AS spell
    FROM linked
)
SELECT city, min(loaded_time) AS started_at, max(loaded_time) AS ended_at, sky, count(*) AS points,
    last(next_sky ORDER BY loaded_time) AS next_sky
FROM numbered
GROUP BY city, spell, sky
