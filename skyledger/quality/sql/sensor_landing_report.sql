WITH contents AS (
    SELECT file_name, bool_and(has_header) AS has_header,
        count(*) FILTER (line NOT IN ('', header)) AS lines
    FROM @landed_lines
    GROUP BY file_name
)
SELECT file_name, landed_at, strlen(content) AS size_bytes,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'other_type'
        WHEN content = '' THEN 'empty'
        WHEN NOT has_header THEN 'other_header'
        ELSE 'loadable'
    END AS verdict,
    if(verdict = 'loadable', lines, 0) AS data_lines,
    CASE WHEN data_lines > 0 THEN nullif(
        first(file_name) OVER (PARTITION BY content, verdict ORDER BY landed_at, file_name),
        file_name
    ) END AS copy_of
FROM sensor_files LEFT JOIN contents USING (file_name)
