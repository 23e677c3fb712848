WITH latest AS (
    SELECT * EXCLUDE (day, precedence)
    FROM @ranked_reports
    JOIN (SELECT DISTINCT last_loaded_time - INTERVAL 330 MINUTE AS cutoff FROM load_time_tracker)
        ON loaded_time BETWEEN cutoff - INTERVAL 24 HOUR AND cutoff
    QUALIFY precedence = min(precedence) OVER (PARTITION BY cutoff, station_id, date)
), held AS (
    SELECT station_id, date, loaded_time, TIMESTAMP '0001-01-01' AS cutoff FROM final_station
    UNION ALL
    SELECT station_id, date, loaded_time, cutoff FROM latest
)
FROM latest
WHERE NOT EXISTS (
    FROM held
    WHERE held.station_id IS NOT DISTINCT FROM latest.station_id
        AND held.date IS NOT DISTINCT FROM latest.date
        AND held.loaded_time >= latest.loaded_time AND held.cutoff < latest.cutoff
)
