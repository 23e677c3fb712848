WITH wanted AS (
    SELECT * EXCLUDE (day, precedence)
    FROM @ranked_reports
    WHERE loaded_time <= @cutoff
    QUALIFY precedence = min(precedence) OVER (PARTITION BY station_id, date)
), wrong AS (
    FROM weather_station_data EXCEPT FROM wanted
), stored AS (
    SELECT station_id, date, count(*) FILTER (NOT is_wrong) AS old_rows, max(is_wrong) AS differs
    FROM (SELECT *, false AS is_wrong FROM weather_station_data UNION ALL SELECT *, true FROM wrong)
    GROUP BY ALL
)
SELECT coalesce(w.station_id, s.station_id) AS station_id, coalesce(w.date, s.date) AS date,
    w.* EXCLUDE (station_id, date),
    CASE
        WHEN s.old_rows IS NULL THEN 'insert'
        WHEN w.loaded_time IS NULL THEN 'delete'
        WHEN s.differs THEN 'update'
        WHEN s.old_rows > 1 THEN 'collapse'
    END AS action,
    coalesce(s.old_rows, 0) AS old_rows
FROM wanted w
FULL JOIN stored s
    ON w.station_id IS NOT DISTINCT FROM s.station_id AND w.date IS NOT DISTINCT FROM s.date
WHERE action IS NOT NULL AND @cutoff IS NOT NULL
