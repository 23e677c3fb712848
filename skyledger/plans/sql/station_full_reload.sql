SELECT * EXCLUDE (day, precedence), count(*) OVER same_key AS versions
FROM @ranked_reports
WINDOW same_key AS (PARTITION BY station_id, date)
QUALIFY precedence = min(precedence) OVER same_key
