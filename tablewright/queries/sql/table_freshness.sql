-- When each table was last written, with how many rows, and whether that is a day ago or more.
WITH loads AS (
    SELECT DISTINCT log_id, endpoint_id, table_name, logged_at, records
    FROM endpoint_logs
    WHERE kind = 'written' AND table_name IS NOT NULL AND logged_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT endpoint_id, table_name, tenant, count(*) AS load_count, max(logged_at) AS written_at,
    last(records ORDER BY logged_at, log_id) AS records,
    max(logged_at) <= TIMESTAMPTZ '2024-03-31 00:00:00+00' AS stale
FROM loads
LEFT JOIN endpoint_specs USING (endpoint_id)
GROUP BY endpoint_id, table_name, tenant
