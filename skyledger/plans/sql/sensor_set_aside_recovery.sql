WITH lines AS (
    SELECT file_name, line_no, header, line, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM (
        SELECT * REPLACE (if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS line)
        FROM @landed_lines WHERE NOT has_header
    )
), layouts AS (
    SELECT file_name, line AS first_line,
        CASE
            WHEN list_sort([name FOR name IN names IF list_contains(standard, name)])
                = list_sort(standard) THEN 'named'
            WHEN len(cells) = 6 AND cells[3] SIMILAR TO '.{19}[+-]\d\d:\d\d'
                AND try_cast(cells[3][:19] AS TIMESTAMP) IS NOT NULL THEN 'headerless'
        END AS layout,
        [list_position(names, name) FOR name IN standard] AS places
    FROM (
        SELECT *, [lower(trim(cell, ' ')) FOR cell IN cells] AS names,
            string_split(lower(header), ',') AS standard
        FROM lines WHERE line_no = 1
    )
), arranged AS (
    SELECT file_name, line_no, layout,
        if(layout = 'named', [cells[place] FOR place IN places], cells) AS cells
    FROM lines JOIN layouts USING (file_name)
    WHERE line NOT IN ('', header)
        AND (layout = 'headerless' OR layout = 'named' AND line != first_line)
)
SELECT file_name, line_no, layout, cells[1] AS sensor_id, cells[2] AS location,
    CASE WHEN cells[3] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d' THEN
        try_cast(cells[3][:19] AS TIMESTAMP) - to_minutes(
            try_cast(cells[3][20:22] AS INT) * 60 + try_cast(cells[3][20] || cells[3][24:25] AS INT)
        )
    END AS timestamp,
    numbers[4] AS temp_celsius, numbers[5] AS humidity_percent, numbers[6] AS rain_mm
FROM (
    SELECT *, [
        try_cast(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
        FOR cell IN cells
    ] AS numbers
    FROM arranged
)
