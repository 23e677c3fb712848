WITH series AS (FROM @daily_maxima), thresholds AS (
    SELECT station_id, list(max_temp ORDER BY max_temp)[ceil(0.9 * count(*))::BIGINT] AS threshold
    FROM series
    GROUP BY ALL
), hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS run
    FROM series JOIN thresholds USING (station_id)
    WHERE max_temp > threshold
)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
    max(max_temp) AS peak_temp, threshold
FROM hot
GROUP BY station_id, threshold, run
HAVING count(*) >= 3
