-- The readings in the loadable files.
SELECT cells[1] AS sensor_id, cells[2] AS location, times[3] AS timestamp,
    numbers[4] AS temp_celsius, numbers[5] AS humidity_percent, numbers[6] AS rain_mm,
    file_name AS source_file
FROM @landed_cells
