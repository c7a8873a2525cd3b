-- Seconds from booking to settlement per transaction type.
SELECT transaction_type,
       COUNT(*) AS settled,
       MIN(date_sub('second', date, date_settled)) AS min_seconds,
       AVG(date_sub('second', date, date_settled)) AS avg_seconds,
       MAX(date_sub('second', date, date_settled)) AS max_seconds
FROM cleared_transactions
WHERE date IS NOT NULL AND date_settled IS NOT NULL
GROUP BY transaction_type
