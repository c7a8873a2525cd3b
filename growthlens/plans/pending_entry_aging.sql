-- Pending entries without a cleared entry of the same id, by type and age bucket as of the latest ledger date.
WITH as_of AS (
    SELECT timezone('UTC', MAX(d)) AS as_of FROM (SELECT date AS d FROM cleared_transactions UNION ALL SELECT date FROM uncleared_transactions)
), pending AS (
    SELECT u.* FROM uncleared_transactions u
    WHERE u.transaction_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM cleared_transactions c WHERE c.transaction_id = u.transaction_id)
), aged AS (
    SELECT transaction_type, COALESCE(CAST(debit."integer" AS DOUBLE), debit."float") AS debit,
           CASE WHEN date IS NULL THEN 'undated'
                WHEN date_sub('day', timezone('UTC', date), (SELECT as_of FROM as_of)) >= 91 THEN '90d+'
                WHEN date_sub('day', timezone('UTC', date), (SELECT as_of FROM as_of)) >= 31 THEN '31-90d'
                WHEN date_sub('day', timezone('UTC', date), (SELECT as_of FROM as_of)) >= 8 THEN '8-30d'
                WHEN date_sub('day', timezone('UTC', date), (SELECT as_of FROM as_of)) >= 2 THEN '2-7d'
                ELSE '0-1d' END AS age_bucket
    FROM pending
)
SELECT transaction_type, age_bucket, COUNT(*) AS entries, SUM(debit) AS debit_total
FROM aged GROUP BY 1, 2
