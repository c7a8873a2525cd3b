-- The snapshot of 31 December 2024: one row per exported collection with its row count.
SELECT DATE '2024-12-31' AS snapshot_day, 'cards' AS collection, COUNT(*) AS row_count FROM cards
UNION ALL SELECT DATE '2024-12-31', 'customers', COUNT(*) FROM customer_docs
UNION ALL SELECT DATE '2024-12-31', 'transactions', COUNT(*) FROM cleared_transactions
UNION ALL SELECT DATE '2024-12-31', 'uncleared_transactions', COUNT(*) FROM uncleared_transactions
