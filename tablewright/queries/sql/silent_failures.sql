-- Tables that a successful job left out, or shrank to under half of the successful job before it.
WITH successful AS (
    SELECT endpoint_id, job_id,
        lag(job_id) OVER (PARTITION BY endpoint_id ORDER BY min(logged_at), job_id) AS previous_job_id
    FROM endpoint_logs
    WHERE job_id IS NOT NULL
    GROUP BY endpoint_id, job_id
    HAVING bool_or(kind = 'completed') AND NOT bool_or(kind IN ('failed', 'no_data'))
), loads AS (
    SELECT endpoint_id, job_id, table_name, records
    FROM endpoint_logs
    WHERE kind = 'written' AND table_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint_id, job_id, table_name ORDER BY log_id DESC) = 1
)
SELECT j.endpoint_id, j.job_id, earlier.table_name,
    CASE WHEN later.table_name IS NULL THEN 'missing' ELSE 'shrunk' END AS problem,
    j.previous_job_id, earlier.records AS previous_records, later.records
FROM successful j
JOIN loads earlier ON earlier.endpoint_id = j.endpoint_id AND earlier.job_id = j.previous_job_id
LEFT JOIN loads later
    ON later.endpoint_id = j.endpoint_id AND later.job_id = j.job_id AND later.table_name = earlier.table_name
WHERE later.table_name IS NULL OR CAST(later.records AS HUGEINT) * 2 < earlier.records
