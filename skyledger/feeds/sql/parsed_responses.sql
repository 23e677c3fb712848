-- Each successful response with its JSON object and the weather fields taken from it.
SELECT response_id, fetched_at, doc,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS location_timestamp,
    doc ->> '$.name' AS city,
    try_cast((doc -> '$.coord.lat')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((doc -> '$.coord.lon')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
    try_cast(regexp_extract((doc -> '$.main.humidity')::VARCHAR, '^-?\d+$') AS INT) AS humidity,
    try_cast(regexp_extract((doc -> '$.main.pressure')::VARCHAR, '^-?\d+$') AS INT) AS pressure,
    try_cast((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
    doc ->> '$.weather[0].description' AS weather_description
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM api_responses
    WHERE status_code = 200
)
