-- The child rows and cents of each pay batch.
WITH responses AS (
    SELECT batch_id, [r FOR r IN coalesce(responses, []) IF r IS NOT NULL] AS responses FROM pay_batches
), statements AS (
    SELECT *, [s FOR s IN flatten([r.body.statements FOR r IN responses]) IF s IS NOT NULL] AS statements
    FROM responses
), amounts AS (
    SELECT *,
        [e.cents FOR e IN flatten([s.earnings FOR s IN statements]) IF e IS NOT NULL] AS earned,
        [d.cents FOR d IN flatten([s.deductions FOR s IN statements]) IF d IS NOT NULL] AS deducted
    FROM statements
)
SELECT batch_id, len(responses) AS response_count, len(statements) AS statement_count,
    len(earned) AS earning_count, len(deducted) AS deduction_count,
    CAST(coalesce(list_sum(earned), 0) AS BIGINT) AS earned_cents,
    CAST(coalesce(list_sum(deducted), 0) AS BIGINT) AS deducted_cents
FROM amounts
