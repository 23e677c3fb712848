SELECT sensor_id, location, timestamp, temp_celsius, loaded_time AS weather_time, temperature,
    pressure, wind_speed
FROM (SELECT *, row_number() OVER () AS reading FROM sensor_readings)
LEFT JOIN (FROM weather_history WHERE temperature BETWEEN 180 AND 340)
    ON lower(trim(city, ' ')) = lower(trim(location, ' '))
    AND loaded_time BETWEEN timestamp - INTERVAL 60 MINUTE AND timestamp
QUALIFY row_number() OVER (
    PARTITION BY reading ORDER BY loaded_time DESC, temperature DESC, pressure DESC, wind_speed DESC
) = 1
