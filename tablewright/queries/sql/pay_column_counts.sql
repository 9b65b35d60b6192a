-- The rows of each table that the pay batches split into, and the non-null values of each data column.
WITH responses AS (
    SELECT * FROM (SELECT unnest(responses) AS r FROM pay_batches) WHERE r IS NOT NULL
), statements AS (
    SELECT * FROM (SELECT unnest(r.body.statements) AS s FROM responses) WHERE s IS NOT NULL
), counts AS (
    SELECT '' AS suffix, count(*) AS row_count,
        MAP {'BATCH_ID': count(batch_id), 'ENDPOINT_ID': count(endpoint_id), 'RUN_ID': count(run_id),
            'LANDED_AT': count(landed_at), 'ORIGIN_SYSTEM': count(origin.system),
            'CLIENT_VERSION': count(origin.client.version), 'CLIENT_SANDBOX': count(origin.client.sandbox)} AS filled
    FROM pay_batches
    UNION ALL
    SELECT '_WARNINGS', count(*), MAP {'WARNINGS': count(w)} FROM (SELECT unnest(warnings) AS w FROM pay_batches)
    UNION ALL
    SELECT '_RESPONSES', count(*),
        MAP {'WORKER_KEY': count(r.worker_key), 'CODE': count(r.code), 'BODY_STATUS': count(r.body.status)}
    FROM responses
    UNION ALL
    SELECT '_RESPONSES_BODY_STATEMENTS', count(*),
        MAP {'STATEMENT_NO': count(s.statement_no), 'PAID': count(s.paid), 'METHOD': count(s.method),
            'NET_CENTS': count(s.net.cents), 'NET_CURRENCY': count(s.net.currency),
            'NET_BANK_CODE': count(s.net.bank.code), 'NET_SHARES': count(s.net.shares)}
    FROM statements
    UNION ALL
    SELECT '_RESPONSES_BODY_STATEMENTS_EARNINGS', count(*),
        MAP {'KIND': count(e.kind), 'CENTS': count(e.cents), 'HOURS': count(e.hours),
            'RATE_CENTS': count(e.rate.cents), 'RATE_UNIT': count(e.rate.unit), 'CODES': count(e.codes)}
    FROM (SELECT unnest(s.earnings) AS e FROM statements) WHERE e IS NOT NULL
    UNION ALL
    SELECT '_RESPONSES_BODY_STATEMENTS_DEDUCTIONS', count(*),
        MAP {'NAME': count(d.name), 'CENTS': count(d.cents), 'PRE_TAX': count(d.pre_tax)}
    FROM (SELECT unnest(s.deductions) AS d FROM statements) WHERE d IS NOT NULL
)
SELECT 'PAY_BATCHES' || suffix AS table_name, unnest(map_keys(filled)) AS column_name, row_count,
    unnest(map_values(filled)) AS value_count
FROM counts
WHERE row_count > 0
