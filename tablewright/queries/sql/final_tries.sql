-- The answer on which each URL ends when a passing failure is tried once more.
WITH tries AS (
    SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY response_id) AS INTEGER) AS tries,
        response_id, status, strlen(body) AS body_bytes,
        status IS NULL OR status = 429 OR status >= 500 AS gave_up,
        count(*) OVER (PARTITION BY url) AS recorded
    FROM api_responses
)
SELECT t.url, t.tries, t.response_id, t.status, t.body_bytes, t.gave_up
FROM tries f
JOIN tries t ON t.url = f.url AND t.tries = CASE WHEN f.gave_up AND f.recorded > 1 THEN 2 ELSE 1 END
WHERE f.tries = 1
