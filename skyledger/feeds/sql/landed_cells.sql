-- Each data line of the loadable files with its cells as text, as numbers and as UTC times.
WITH texts AS (
    SELECT file_name, landed_at, line_no, line, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM @landed_lines
    WHERE has_header AND line NOT IN ('', header)
)
SELECT *,
    [
        try_cast(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
        FOR cell IN cells
    ] AS numbers,
    [
        CASE WHEN cell SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d' THEN
            try_cast(cell[:19] AS TIMESTAMP) - to_minutes(
                try_cast(cell[20:22] AS INT) * 60 + try_cast(cell[20] || cell[24:25] AS INT)
            )
        END
        FOR cell IN cells
    ] AS times
FROM texts
