WITH reports AS (
    SELECT date::DATE AS day, count(DISTINCT loaded_time) AS sendings,
        (min(loaded_time)::DATE - date::DATE)::INT AS delay,
        (max(loaded_time)::DATE - date::DATE)::INT AS settling
    FROM station_data
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND loaded_time IS NOT NULL
    GROUP BY station_id, date::DATE
)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS reports,
    count(*) FILTER (sendings > 1) AS resent,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_delay,
    list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_delay,
    max(delay) AS max_delay, max(settling) AS max_settling
FROM reports
GROUP BY ALL
