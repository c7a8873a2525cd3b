-- Every first open with each issue event whose user_id is the open's distinct_id, and the user's earliest deposit.
WITH deposits AS (
    SELECT distinct_id, time,
           CASE WHEN NOT json_valid(properties) THEN NULL
                WHEN json_type(properties, '$.amount') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$.amount')
                WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                     THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                    = CAST(json_extract(properties, '$.amount') AS DOUBLE)
                               THEN regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                               ELSE json_extract_string(properties, '$.amount') END
           END AS amount
    FROM product_events WHERE event_name = 'account_deposit'
), first_deposit AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY time NULLS FIRST, amount NULLS FIRST) AS rn
        FROM deposits
    ) WHERE rn = 1
)
SELECT o.user_id, o.distinct_id, timezone('UTC', o.time) AS first_open_time, timezone('UTC', i.time) AS account_issued_time,
       timezone('UTC', d.time) AS deposit_time, d.amount AS deposit_amount,
       date_sub('second', o.time, d.time) AS first_open_to_deposit_seconds,
       date_sub('second', i.time, d.time) AS account_issued_to_deposit_seconds,
       date_sub('second', o.time, i.time) AS first_open_to_account_issued_seconds
FROM product_events o
LEFT JOIN product_events i ON i.event_name = 'account_issued' AND i.user_id = o.distinct_id
LEFT JOIN first_deposit d ON d.distinct_id = o.distinct_id
WHERE o.event_name = '$ae_first_open'
ORDER BY o.distinct_id
