SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (status_code = 200) AS succeeded,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code NOT IN (200, 429) AND status_code NOT BETWEEN 500 AND 599)
        AS other_errors,
    avg((status_code IS DISTINCT FROM 200)::INT) AS failure_share,
    count(DISTINCT requested_city) FILTER (status_code IS DISTINCT FROM 200) AS failing_cities
FROM api_responses
GROUP BY ALL
