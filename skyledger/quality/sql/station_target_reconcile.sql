WITH parts AS (
    SELECT *, 'final' AS part FROM final_station
    UNION ALL SELECT *, 'warehouse' FROM weather_station_data
    UNION ALL SELECT *, 'extra final' FROM (FROM final_station EXCEPT ALL FROM weather_station_data)
    UNION ALL SELECT *, 'extra warehouse'
        FROM (FROM weather_station_data EXCEPT ALL FROM final_station)
    UNION ALL SELECT *, 'one-sided' FROM (FROM final_station EXCEPT FROM weather_station_data)
    UNION ALL SELECT *, 'one-sided' FROM (FROM weather_station_data EXCEPT FROM final_station)
)
SELECT station_id, date,
    CASE
        WHEN NOT bool_or(part = 'warehouse') THEN 'only_final'
        WHEN NOT bool_or(part = 'final') THEN 'only_warehouse'
        WHEN bool_or(part = 'one-sided') THEN 'values_differ'
        ELSE 'copies_differ'
    END AS finding,
    count(*) FILTER (part = 'final') AS final_rows,
    count(*) FILTER (part = 'warehouse') AS warehouse_rows,
    count(*) FILTER (part = 'extra final') AS surplus_final,
    count(*) FILTER (part = 'extra warehouse') AS surplus_warehouse
FROM parts
GROUP BY ALL
HAVING surplus_final + surplus_warehouse > 0
