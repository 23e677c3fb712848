-- The current report of each station and calendar day, and the number of its rows.
SELECT *, count(*) OVER same_day AS input_rows
FROM @ranked_reports
WHERE station_id IS NOT NULL AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY station_id, day)
QUALIFY precedence = min(precedence) OVER same_day
