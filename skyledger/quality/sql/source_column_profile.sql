WITH records AS (
    SELECT 'weather_history' AS table_name, to_json(t) AS doc FROM weather_history t
    UNION ALL SELECT 'station_data', to_json(t) FROM station_data t
    UNION ALL SELECT 'sensor_readings', to_json(t) FROM sensor_readings t
), cells AS (
    SELECT table_name, column_name, data_type, doc, doc ->> column_name AS cell,
        CASE WHEN data_type IN ('INTEGER', 'DOUBLE') THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN data_type = 'TIMESTAMP' THEN try_cast(cell AS TIMESTAMP) END AS moment,
        CASE WHEN data_type = 'VARCHAR' THEN cell END AS words
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name IN ('weather_history', 'station_data', 'sensor_readings')
)
SELECT table_name, column_name, count(doc) AS row_count, count(doc) - count(cell) AS null_count,
    count(DISTINCT number) + count(DISTINCT moment) + count(DISTINCT words) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time, max(length(words)) AS max_length
FROM cells
GROUP BY ALL
