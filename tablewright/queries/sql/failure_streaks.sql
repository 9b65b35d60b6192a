-- Stretches of two or more consecutive failed jobs, and the start of the job after each.
WITH jobs AS (
    SELECT endpoint_id, job_id, min(logged_at) AS started, bool_or(kind = 'failed') AS failed
    FROM endpoint_logs
    WHERE job_id IS NOT NULL
    GROUP BY endpoint_id, job_id
), numbered AS (
    SELECT *, lead(started) OVER in_order AS next_started, row_number() OVER in_order AS place,
        row_number() OVER (PARTITION BY endpoint_id, failed ORDER BY started, job_id) AS place_among_alike
    FROM jobs
    WINDOW in_order AS (PARTITION BY endpoint_id ORDER BY started, job_id)
)
SELECT endpoint_id, first(job_id ORDER BY place) AS first_job_id, count(*) AS job_count,
    min(started) AS began_at, max(started) AS last_failed_at, last(next_started ORDER BY place) AS recovered_at
FROM numbered
WHERE failed
GROUP BY endpoint_id, place - place_among_alike
HAVING count(*) >= 2
