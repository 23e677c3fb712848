SELECT city, count(*) OVER same_city AS published, count(*) OVER same_city AS stored,
    min(fetched_at) OVER same_city AS first_time, fetched_at AS last_time,
    temperature, latitude AS lat, longitude AS lon
FROM @published_events
WINDOW same_city AS (PARTITION BY city)
QUALIFY row_number() OVER (
    same_city ORDER BY fetched_at DESC, temperature DESC, latitude DESC, longitude DESC
) = 1
