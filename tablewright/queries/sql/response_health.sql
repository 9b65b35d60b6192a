-- Errors, throttling, timeouts and bytes per endpoint and UTC hour.
SELECT endpoint_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS response_count,
    count(*) FILTER (status IN (200, 202)) AS accepted_count,
    count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (status IS NULL) AS timeout_count,
    count(*) FILTER (status NOT IN (200, 202, 429)) AS error_count,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes,
    max(elapsed_ms) AS slowest_ms
FROM api_responses
GROUP BY 1, 2
