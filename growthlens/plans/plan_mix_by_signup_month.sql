-- Sign-ups per month and stored plan.
SELECT strftime(timezone('UTC', created_at.date_time), '%Y-%m') AS month, billing.account_type AS plan, COUNT(*) AS customers
FROM customer_docs
GROUP BY 1, 2
