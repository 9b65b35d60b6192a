-- The earnings of each endpoint's newest completed run, per department and kind.
WITH current_runs AS (
    SELECT endpoint_id, run_id FROM sync_runs WHERE status = 'completed'
    QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY started_at DESC, run_id DESC) = 1
), workers AS (
    SELECT worker_key, department FROM warehouse_workers
    QUALIFY row_number() OVER (PARTITION BY worker_key ORDER BY updated_at DESC NULLS LAST, worker_gid DESC) = 1
), responses AS (
    SELECT endpoint_id, unnest(responses) AS response FROM pay_batches JOIN current_runs USING (endpoint_id, run_id)
), statements AS (
    SELECT endpoint_id, response.worker_key AS worker_key, unnest(response.body.statements) AS pay FROM responses
), earnings AS (
    SELECT endpoint_id, worker_key, unnest(pay.earnings) AS earning FROM statements
)
SELECT endpoint_id, department, earning.kind AS kind, count(*) AS earning_count,
    count(DISTINCT worker_key) AS worker_count, CAST(coalesce(sum(earning.cents), 0) AS BIGINT) AS total_cents
FROM earnings
LEFT JOIN workers USING (worker_key)
WHERE earning IS NOT NULL
GROUP BY 1, 2, 3
