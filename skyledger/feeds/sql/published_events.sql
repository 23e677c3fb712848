-- The flat events of the responses that hold any weather, with their fetch time.
SELECT * EXCLUDE (response_id, doc)
FROM @parsed_responses
WHERE coalesce(city, weather_description) IS NOT NULL
    OR coalesce(latitude, longitude, temperature, humidity, pressure, wind_speed) IS NOT NULL
