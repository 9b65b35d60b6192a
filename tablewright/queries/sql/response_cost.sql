-- The least-squares line of response time on body size, per endpoint.
SELECT endpoint_id, count(*) AS response_count,
    regr_intercept(elapsed_ms, strlen(body) / 1000) AS base_ms,
    regr_slope(elapsed_ms, strlen(body) / 1000) AS ms_per_kb
FROM api_responses
WHERE status IN (200, 202) AND body IS NOT NULL AND elapsed_ms IS NOT NULL
GROUP BY endpoint_id
HAVING count(DISTINCT strlen(body)) >= 2
