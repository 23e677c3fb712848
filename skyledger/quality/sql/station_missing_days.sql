SELECT station_id, day + 1 AS first_missing, lead(day) OVER series - 1 AS last_missing,
    (lead(day) OVER series - day - 1)::INT AS missing_days
FROM @daily_reports
WINDOW series AS (PARTITION BY station_id ORDER BY day)
QUALIFY missing_days > 0
