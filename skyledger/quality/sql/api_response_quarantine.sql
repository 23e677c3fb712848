SELECT response_id, fetched_at, requested_city, status_code,
    CASE
        WHEN status_code IS NULL THEN 'timeout'
        WHEN status_code != 200 THEN 'error_status'
        WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'no_weather'
        ELSE 'not_object'
    END AS reason
FROM api_responses
WHERE response_id NOT IN (
    SELECT response_id
    FROM @parsed_responses
    WHERE coalesce(city, weather_description) IS NOT NULL
        OR coalesce(latitude, longitude, temperature, humidity, pressure, wind_speed) IS NOT NULL
)
