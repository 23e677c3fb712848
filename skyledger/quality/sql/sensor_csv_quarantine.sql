SELECT file_name, line_no, line,
    CASE
        WHEN len(cells) != 6 THEN 'cell_count'
        WHEN cells[3] IS NOT NULL AND times[3] IS NULL THEN 'bad_timestamp'
        WHEN list_count(numbers[4:6]) < list_count(cells[4:6]) THEN 'bad_number'
    END AS reason
FROM @landed_cells
WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, 'bad_header'
FROM @landed_lines JOIN sensor_files USING (file_name)
WHERE line_no = 1 AND NOT has_header AND content != ''
