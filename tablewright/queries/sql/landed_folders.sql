-- What each folder of the landing area holds.
SELECT coalesce(tenant, 'unknown') AS tenant, coalesce(schema_name, 'unknown') AS schema_name, endpoint_name, run_id,
    count(*) AS doc_count, count(*) - count(body) AS null_bodies,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes, max(landed_at) AS last_landed_at
FROM raw_documents
LEFT JOIN endpoint_specs USING (endpoint_id)
GROUP BY 1, 2, 3, 4
