WITH arrivals AS (
    SELECT *, [min_temp, max_temp, avg_humidity, precipitation_mm] AS measures
    FROM @ranked_reports
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND loaded_time IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY station_id, date, loaded_time)
), changes AS (
    SELECT * FROM arrivals
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY station_id, date ORDER BY loaded_time)
)
SELECT station_id, date, (row_number() OVER in_order)::INT AS version,
    min_temp, max_temp, avg_humidity, precipitation_mm,
    loaded_time AS valid_from, lead(loaded_time) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY station_id, date ORDER BY loaded_time)
