-- Per transaction id: which ledgers hold it, row counts, and whether type or debit disagree.
WITH c AS (
    SELECT transaction_id, transaction_type AS t, COALESCE(CAST(debit."integer" AS DOUBLE), debit."float") AS d
    FROM cleared_transactions WHERE transaction_id IS NOT NULL
), u AS (
    SELECT transaction_id, transaction_type AS t, COALESCE(CAST(debit."integer" AS DOUBLE), debit."float") AS d
    FROM uncleared_transactions WHERE transaction_id IS NOT NULL
), ids AS (
    SELECT transaction_id FROM c UNION SELECT transaction_id FROM u
)
SELECT i.transaction_id,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.transaction_id = i.transaction_id)
                 AND EXISTS (SELECT 1 FROM u WHERE u.transaction_id = i.transaction_id) THEN 'both'
            WHEN EXISTS (SELECT 1 FROM c WHERE c.transaction_id = i.transaction_id) THEN 'cleared_only'
            ELSE 'uncleared_only' END AS status,
       (SELECT COUNT(*) FROM c WHERE c.transaction_id = i.transaction_id) AS cleared_rows,
       (SELECT COUNT(*) FROM u WHERE u.transaction_id = i.transaction_id) AS uncleared_rows,
       EXISTS (SELECT 1 FROM c JOIN u ON c.transaction_id = u.transaction_id
               WHERE c.transaction_id = i.transaction_id AND c.t IS DISTINCT FROM u.t) AS type_mismatch,
       EXISTS (SELECT 1 FROM c JOIN u ON c.transaction_id = u.transaction_id
               WHERE c.transaction_id = i.transaction_id AND c.d IS DISTINCT FROM u.d) AS debit_mismatch
FROM ids i
