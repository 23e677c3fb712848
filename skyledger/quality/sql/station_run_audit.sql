WITH loads AS (
    SELECT cutoff, lag(cutoff) OVER (ORDER BY cutoff) AS previous_cutoff
    FROM (SELECT DISTINCT last_loaded_time - INTERVAL 330 MINUTE AS cutoff FROM load_time_tracker)
    WHERE cutoff IS NOT NULL
), reports AS (
    SELECT *, 'source' AS side FROM station_data
    UNION ALL SELECT *, 'final' FROM final_station
    UNION ALL SELECT *, 'warehouse' FROM weather_station_data
)
SELECT cutoff, previous_cutoff,
    count(*) FILTER (side = 'source') AS source_rows,
    count(DISTINCT (station_id, date)) FILTER (side = 'source') AS expected_rows,
    count(*) FILTER (side = 'final') AS final_rows,
    count(*) FILTER (side = 'warehouse') AS warehouse_rows,
    final_rows = expected_rows AND warehouse_rows = expected_rows AS balanced
FROM loads
LEFT JOIN reports ON loaded_time <= cutoff AND loaded_time > coalesce(previous_cutoff, '-infinity')
GROUP BY cutoff, previous_cutoff
