SELECT *, concat_ws(
    ',',
    CASE WHEN station_id IS NULL OR station_id NOT SIMILAR TO 'S[0-9]+' THEN 'bad_id' END,
    CASE WHEN date IS NULL OR loaded_time IS NULL THEN 'no_time' END,
    CASE WHEN date > loaded_time THEN 'future_date' END,
    CASE WHEN min_temp + max_temp + avg_humidity + precipitation_mm IS NULL THEN 'no_measure' END,
    CASE
        WHEN min_temp NOT BETWEEN -10 AND 30 OR max_temp NOT BETWEEN -9 AND 45
            OR avg_humidity NOT BETWEEN 30 AND 90 OR precipitation_mm NOT BETWEEN 0 AND 20
        THEN 'out_of_range'
    END,
    CASE WHEN max_temp < min_temp THEN 'temp_order' END
) AS faults
FROM station_data
WHERE faults != ''
