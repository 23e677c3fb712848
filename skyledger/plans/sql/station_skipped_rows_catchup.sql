WITH passed AS (
    SELECT * EXCLUDE (day, precedence)
    FROM @ranked_reports
    WHERE coalesce(loaded_time, '-infinity') <= @cutoff
    QUALIFY precedence = min(precedence) OVER (PARTITION BY station_id, date)
), stored AS (
    SELECT station_id, date, coalesce(max(loaded_time), '-infinity') AS newest
    FROM final_station
    GROUP BY ALL
)
SELECT p.*, if(s.newest IS NULL, 'missing', 'stale') AS reason
FROM passed p
LEFT JOIN stored s
    ON p.station_id IS NOT DISTINCT FROM s.station_id AND p.date IS NOT DISTINCT FROM s.date
WHERE s.newest IS NULL OR p.loaded_time > s.newest
