SELECT
    CASE grouping(station_id, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'station' ELSE 'network'
    END AS level,
    station_id, year, month, count(*) AS days,
    min(min_temp) FILTER (min_temp BETWEEN -10 AND 45) AS lowest_temp,
    max(max_temp) FILTER (max_temp BETWEEN -10 AND 45) AS highest_temp,
    avg(max_temp) FILTER (max_temp BETWEEN -10 AND 45) AS mean_max_temp,
    sum(precipitation_mm) FILTER (precipitation_mm >= 0) AS total_precipitation,
    count(*) FILTER (precipitation_mm >= 1) AS wet_days
FROM (SELECT *, year(day)::INT AS year, month(day)::INT AS month FROM @daily_reports)
GROUP BY ROLLUP (station_id, year, month)
HAVING count(*) > 0
