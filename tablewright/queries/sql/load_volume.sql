-- Each tenant's audit events and loaded rows per UTC day, counting every event once.
SELECT coalesce(tenant, 'unknown') AS tenant, CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS log_date,
    count(*) FILTER (kind = 'written') AS written_count,
    count(*) FILTER (kind = 'no_data') AS no_data_count,
    count(*) FILTER (kind = 'failed') AS failed_count,
    count(*) FILTER (kind = 'completed') AS completed_count,
    CAST(coalesce(sum(records) FILTER (kind = 'written'), 0) AS BIGINT) AS total_records
FROM (SELECT DISTINCT * FROM endpoint_logs) events
LEFT JOIN endpoint_specs USING (endpoint_id)
GROUP BY 1, 2
