-- Per user with a first open: earliest open, earliest issue and earliest deposit by distinct_id, and the durations.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY distinct_id, event_name
                                 ORDER BY time NULLS FIRST, properties NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM product_events
    WHERE event_name IN ('$ae_first_open', 'account_issued', 'account_deposit')
), firsts AS (
    SELECT * FROM ranked WHERE rn = 1
), o AS (
    SELECT * FROM firsts WHERE event_name = '$ae_first_open'
), i AS (
    SELECT * FROM firsts WHERE event_name = 'account_issued'
), d AS (
    SELECT distinct_id, time,
           CASE WHEN NOT json_valid(properties) THEN NULL
                WHEN json_type(properties, '$.amount') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$.amount')
                WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                     THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                    = CAST(json_extract(properties, '$.amount') AS DOUBLE)
                               THEN regexp_extract(properties, '"amount"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                               ELSE json_extract_string(properties, '$.amount') END
           END AS amount
    FROM firsts WHERE event_name = 'account_deposit'
)
SELECT o.user_id, o.distinct_id, timezone('UTC', o.time) AS first_open_time, timezone('UTC', i.time) AS account_issued_time,
       timezone('UTC', d.time) AS deposit_time, d.amount AS deposit_amount,
       date_sub('second', o.time, d.time) AS first_open_to_deposit_seconds,
       date_sub('second', i.time, d.time) AS account_issued_to_deposit_seconds,
       date_sub('second', o.time, i.time) AS first_open_to_account_issued_seconds
FROM o LEFT JOIN i USING (distinct_id) LEFT JOIN d USING (distinct_id)
