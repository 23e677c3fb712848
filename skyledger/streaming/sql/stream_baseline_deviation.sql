WITH baselines AS (
    SELECT city, hour(loaded_time) AS hour, count(*) AS baseline_records,
        min(temperature) AS baseline_low, max(temperature) AS baseline_high
    FROM weather_history
    WHERE temperature BETWEEN 180 AND 340
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, m.city, loaded_time, temperature,
    baseline_records, baseline_low, baseline_high,
    CASE WHEN temperature < baseline_low THEN 'below' WHEN temperature > baseline_high THEN 'above' END
        AS side
FROM @usable_messages m JOIN baselines b ON m.city = b.city AND hour(loaded_time) = b.hour
WHERE baseline_records >= 5 AND side IS NOT NULL
