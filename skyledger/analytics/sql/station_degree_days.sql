SELECT station_id, date_trunc('month', day)::DATE AS month, count(*) AS days,
    sum(greatest(18 - (min_temp + max_temp) / 2, 0)) AS heating_degree_days,
    sum(greatest((min_temp + max_temp) / 2 - 18, 0)) AS cooling_degree_days,
    count(*) FILTER (min_temp < 0) AS frost_days,
    count(*) = dayofmonth(last_day(min(day))) AS complete
FROM @daily_reports
WHERE min_temp BETWEEN -10 AND 30 AND max_temp BETWEEN -9 AND 45 AND min_temp <= max_temp
GROUP BY 1, 2
