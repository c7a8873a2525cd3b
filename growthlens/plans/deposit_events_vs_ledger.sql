-- App-reported deposits versus ledger deposit entries per customer id and UTC day.
WITH app AS (
    SELECT json_extract_string(properties, '$.customer_id') AS customer_id, CAST(timezone('UTC', time) AS DATE) AS day,
           COUNT(*) AS n
    FROM product_events
    WHERE event_name = 'account_deposit' AND time IS NOT NULL AND json_valid(properties)
      AND json_type(properties, '$.customer_id') = 'VARCHAR'
    GROUP BY 1, 2
), led AS (
    SELECT sender_id AS customer_id, CAST(timezone('UTC', date) AS DATE) AS day, COUNT(*) AS n
    FROM cleared_transactions
    WHERE sender_id IS NOT NULL AND date IS NOT NULL
      AND transaction_type IN ('salary', 'account_deposit', 'one_voucher_redeem', 'absa_atm_deposit')
    GROUP BY 1, 2
)
SELECT COALESCE(a.customer_id, l.customer_id) AS customer_id, COALESCE(a.day, l.day) AS day,
       COALESCE(a.n, 0) AS app_deposits, COALESCE(l.n, 0) AS ledger_deposits,
       CASE WHEN COALESCE(a.n, 0) > 0 AND COALESCE(l.n, 0) > 0 THEN 'matched'
            WHEN COALESCE(a.n, 0) > 0 THEN 'app_only' ELSE 'ledger_only' END AS status
FROM app a FULL JOIN led l ON a.customer_id = l.customer_id AND a.day = l.day
