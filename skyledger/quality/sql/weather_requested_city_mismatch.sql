WITH answers AS (
    SELECT lower(trim(requested_city, ' ')) AS requested, lower(trim(doc ->> 'name', ' ')) AS answered,
        fetched_at,
        try_cast((doc -> '$.coord.lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast((doc -> '$.coord.lon')::VARCHAR AS DOUBLE) AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AS is_placed
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
        FROM (FROM api_archive UNION ALL FROM api_responses)
    )
    WHERE status_code = 200 AND requested_city IS NOT NULL AND json_type(doc, '$.name') = 'VARCHAR'
), homes AS (
    SELECT requested, lat AS home_lat, lon AS home_lon FROM answers WHERE is_placed
    QUALIFY row_number() OVER (PARTITION BY requested ORDER BY fetched_at, lat, lon) = 1
), pairs AS (
    SELECT requested, answered, count(*) AS responses,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        max(CASE WHEN is_placed THEN 2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - home_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(home_lat)) * sin(radians(lon - home_lon) / 2) ** 2
        ))) END) AS shift_km,
        CASE
            WHEN requested != answered THEN 'other_name'
            WHEN shift_km > 50 THEN 'moved'
            ELSE 'as_requested'
        END AS finding
    FROM answers LEFT JOIN homes USING (requested)
    GROUP BY requested, answered
)
FROM pairs
QUALIFY bool_or(finding != 'as_requested') OVER (PARTITION BY requested)
