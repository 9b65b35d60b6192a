-- One line per job: its time span, tables, rows and true outcome.
WITH events AS (
    SELECT *, kind = 'written' AND table_name IS NOT NULL
        AND row_number() OVER (PARTITION BY endpoint_id, job_id, kind, table_name ORDER BY log_id DESC) = 1 AS counts
    FROM endpoint_logs
    WHERE job_id IS NOT NULL
)
SELECT endpoint_id, job_id, min(logged_at) AS first_at, max(logged_at) AS last_at,
    count(*) FILTER (counts) AS table_count,
    CAST(coalesce(sum(records) FILTER (counts), 0) AS BIGINT) AS total_records,
    CASE
        WHEN bool_or(kind = 'failed') THEN 'failed'
        WHEN bool_or(kind = 'no_data') THEN 'no_data'
        WHEN bool_or(kind = 'completed') THEN 'completed'
        ELSE 'unfinished'
    END AS outcome
FROM events
GROUP BY endpoint_id, job_id
