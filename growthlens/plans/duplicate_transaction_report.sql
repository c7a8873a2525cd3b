-- Cleared ids with more than one row, and whether all their rows are equal.
SELECT transaction_id, COUNT(*) AS copies, COUNT(DISTINCT t) = 1 AS identical
FROM cleared_transactions t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING COUNT(*) > 1
