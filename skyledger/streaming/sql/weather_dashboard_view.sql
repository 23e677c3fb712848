SELECT city, temperature || ' °C' AS temperature_label, humidity || ' %' AS humidity_label,
    pressure || ' hPa' AS pressure_label, wind_speed || ' m/s' AS wind_speed_label,
    weather_description, location_timestamp AS last_updated, latitude AS lat, longitude AS lon,
    recency = 1 AS is_newest
FROM (
    SELECT *,
        row_number() OVER (ORDER BY loaded_time DESC, msg_partition DESC, msg_offset DESC) AS recency
    FROM @usable_messages
)
QUALIFY recency = min(recency) OVER (PARTITION BY city)
