-- The numbered lines of all landed CSV files, and whether their file begins with the header.
SELECT file_name, landed_at, lines[1] = header AS has_header, header,
    generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
FROM (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS lines,
        'Sensor_id,location,timestamp,temp_celsius,humidity_percent,rain_mm' AS header
    FROM sensor_files
    WHERE ends_with(file_name, '.csv')
)
