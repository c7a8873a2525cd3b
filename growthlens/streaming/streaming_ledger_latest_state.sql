-- Per transaction id across both ledgers: where it was seen, its type and its largest debit.
WITH c AS (
    SELECT transaction_id, MIN(transaction_type) AS t, MAX(COALESCE(CAST(debit."integer" AS DOUBLE), debit."float")) AS d
    FROM cleared_transactions WHERE transaction_id IS NOT NULL GROUP BY 1
), u AS (
    SELECT transaction_id, MIN(transaction_type) AS t, MAX(COALESCE(CAST(debit."integer" AS DOUBLE), debit."float")) AS d
    FROM uncleared_transactions WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT COALESCE(c.transaction_id, u.transaction_id) AS transaction_id,
       u.transaction_id IS NOT NULL AS seen_pending, c.transaction_id IS NOT NULL AS seen_cleared,
       COALESCE(c.t, u.t) AS transaction_type, COALESCE(c.d, u.d) AS debit
FROM c FULL JOIN u ON c.transaction_id = u.transaction_id
