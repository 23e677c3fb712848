WITH terms AS (
    SELECT *, CASE WHEN temperature BETWEEN 180 AND 340 THEN temperature - 273.15 END AS celsius,
        ln(CASE WHEN humidity BETWEEN 1 AND 100 THEN humidity / 100 END)
            + 17.27 * celsius / (237.7 + celsius) AS g
    FROM weather_history
)
SELECT city, loaded_time, celsius, 237.7 * g / (17.27 - g) AS dew_point,
    CASE WHEN wind_speed >= 0 THEN celsius + 0.33 * 6.105 * exp(g) - 0.7 * wind_speed - 4 END
        AS apparent_celsius
FROM terms
