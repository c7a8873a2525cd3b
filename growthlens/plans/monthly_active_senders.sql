-- Active, new and returning senders per month over the merged ledgers.
WITH merged AS (
    SELECT COALESCE(t.sender_id, u.sender_id) AS sender_id, COALESCE(t.date, u.date) AS date
    FROM cleared_transactions t FULL JOIN uncleared_transactions u ON t.transaction_id = u.transaction_id
), activity AS (
    SELECT DISTINCT sender_id, strftime(timezone('UTC', date), '%Y-%m') AS month
    FROM merged WHERE sender_id IS NOT NULL AND date IS NOT NULL
), firsts AS (
    SELECT sender_id, MIN(month) AS first_month FROM activity GROUP BY 1
)
SELECT a.month, COUNT(*) AS active, COUNT(*) FILTER (WHERE a.month = f.first_month) AS new,
       COUNT(*) - COUNT(*) FILTER (WHERE a.month = f.first_month) AS returning
FROM activity a JOIN firsts f USING (sender_id)
GROUP BY 1
