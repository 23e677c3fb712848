WITH calls AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER in_order AS successes_so_far,
        lead(fetched_at) OVER in_order AS next_time
    FROM api_responses
    WINDOW in_order AS (PARTITION BY requested_city ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, requested_city,
    min(fetched_at) AS started_at,
    first(status_code ORDER BY fetched_at, response_id) AS first_status,
    count(*) AS failures, count(*) - count(status_code) AS timeouts,
    last(next_time ORDER BY fetched_at, response_id) AS recovered_at
FROM calls
WHERE status_code IS DISTINCT FROM 200
GROUP BY requested_city, successes_so_far
