SELECT station_id, date_trunc('month', day)::DATE AS month, count(*) AS days,
    sum(precipitation_mm) FILTER (precipitation_mm >= 0) AS total_precipitation,
    max(max_temp) FILTER (max_temp BETWEEN -9 AND 45) AS highest_temp
FROM @daily_reports
GROUP BY ALL
