-- Deposit events with their amount, customer id, customer name and deposit type as text; numbers as written.
SELECT event_name, timezone('UTC', time) AS time, distinct_id,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$.amount') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$.amount')
            WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$.amount') AS DOUBLE)
                           THEN regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$.amount') END
       END AS amount,
       CASE WHEN json_valid(properties) AND json_type(properties, '$.customer_id') IN ('VARCHAR', 'BOOLEAN')
            THEN json_extract_string(properties, '$.customer_id') END AS customer_id,
       CASE WHEN json_valid(properties) AND json_type(properties, '$.customer_name') IN ('VARCHAR', 'BOOLEAN')
            THEN json_extract_string(properties, '$.customer_name') END AS customer_name,
       CASE WHEN json_valid(properties) AND json_type(properties, '$.deposit_type') IN ('VARCHAR', 'BOOLEAN')
            THEN json_extract_string(properties, '$.deposit_type') END AS deposit_type
FROM product_events
WHERE event_name = 'account_deposit'
