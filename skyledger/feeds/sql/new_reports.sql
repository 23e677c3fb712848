-- The current report of each station and date among those above the mark.
SELECT * EXCLUDE (day, precedence)
FROM @ranked_reports
WHERE @cutoff IS NULL OR loaded_time > @cutoff
QUALIFY precedence = min(precedence) OVER (PARTITION BY station_id, date)
