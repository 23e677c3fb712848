SELECT response_id, {
    name: city,
    coord: CASE json_type(doc, '$.coord') WHEN 'OBJECT' THEN {lat: latitude, lon: longitude} END,
    main: CASE json_type(doc, '$.main') WHEN 'OBJECT' THEN
        {"temp": temperature, humidity: humidity, pressure: pressure}
    END,
    wind: CASE json_type(doc, '$.wind') WHEN 'OBJECT' THEN {speed: wind_speed} END,
    weather: CASE json_type(doc, '$.weather') WHEN 'ARRAY' THEN
        [{description: (item ->> 'description')} FOR item IN json_extract(doc, '$.weather[*]')]
    END,
    ingestion_time: location_timestamp
} AS document
FROM @parsed_responses
WHERE coalesce(doc ->> 'name', doc ->> 'coord', doc ->> 'main', doc ->> 'wind', doc ->> 'weather')
    IS NOT NULL
