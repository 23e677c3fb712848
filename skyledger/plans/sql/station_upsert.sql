WITH stored AS (
    SELECT * FROM final_station
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date
        ORDER BY loaded_time DESC, min_temp DESC, max_temp DESC, avg_humidity DESC,
            precipitation_mm DESC
    ) = 1
), written AS (
    SELECT n.*, if(s.is_stored, 'updated', 'inserted') AS action
    FROM @new_reports n
    LEFT JOIN (SELECT *, true AS is_stored FROM stored) s
        ON n.station_id IS NOT DISTINCT FROM s.station_id AND n.date IS NOT DISTINCT FROM s.date
    WHERE s.is_stored IS NULL OR n.loaded_time > coalesce(s.loaded_time, '-infinity')
)
SELECT * FROM written
UNION ALL
SELECT s.*, 'kept'
FROM stored s
ANTI JOIN written w
    ON w.station_id IS NOT DISTINCT FROM s.station_id AND w.date IS NOT DISTINCT FROM s.date
