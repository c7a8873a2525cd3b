-- uses: priced_ledger
-- Recurring revenue, paying senders and paying rows per month and plan.
SELECT strftime(date, '%Y-%m') AS month, billing_account_type, SUM(mrr_amount) AS mrr,
       COUNT(DISTINCT CASE WHEN mrr_amount > 0 THEN sender_id END) AS paying_senders,
       COUNT(*) FILTER (WHERE mrr_amount > 0) AS transactions
FROM priced_ledger
GROUP BY 1, 2
