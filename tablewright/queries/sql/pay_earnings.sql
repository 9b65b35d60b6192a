-- The earnings within the pay statements. A key is the hash of the batch's key and the row's JSON Pointer.
WITH responses AS (
    SELECT batch_id, generate_subscripts(responses, 1) - 1 AS response_pos, unnest(responses) AS response
    FROM pay_batches
), statements AS (
    SELECT batch_id, response_pos, generate_subscripts(response.body.statements, 1) - 1 AS statement_pos,
        unnest(response.body.statements) AS pay
    FROM responses
), earnings AS (
    SELECT batch_id, response_pos, statement_pos,
        md5('["' || batch_id || '"]') || '/responses/' || response_pos || '/body/statements/' || statement_pos AS place,
        generate_subscripts(pay.earnings, 1) - 1 AS earning_pos, unnest(pay.earnings) AS earning
    FROM statements
)
SELECT batch_id, CAST(response_pos AS INTEGER) AS response_pos, CAST(statement_pos AS INTEGER) AS statement_pos,
    CAST(earning_pos AS INTEGER) AS earning_pos, md5(place || '/earnings/' || earning_pos) AS gid,
    md5(place) AS parent_gid, earning.kind AS kind, earning.cents AS cents, earning.hours AS "hours",
    earning.rate.cents AS rate_cents, earning.rate.unit AS rate_unit, earning.codes AS codes
FROM earnings
WHERE earning IS NOT NULL
