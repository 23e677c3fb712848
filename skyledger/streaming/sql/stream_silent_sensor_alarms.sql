WITH arrivals AS (
    SELECT DISTINCT cells[1] AS sensor_id, landed_at FROM @landed_cells WHERE cells[1] IS NOT NULL
)
SELECT sensor_id, landed_at AS last_arrival, landed_at + INTERVAL 10 MINUTE AS raised_at,
    lead(landed_at) OVER (PARTITION BY sensor_id ORDER BY landed_at) AS cleared_at
FROM arrivals
QUALIFY raised_at < coalesce(cleared_at, max(landed_at) OVER ())
