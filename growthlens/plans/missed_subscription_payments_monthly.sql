-- Customers with a missed subscription payment, by month of the latest miss.
SELECT strftime(timezone('UTC', subscription_payments.missed_payment_date), '%Y-%m') AS month,
       COUNT(*) AS customers,
       CAST(SUM(subscription_payments.number_of_missed_subscription_payments) AS BIGINT) AS missed_total
FROM customer_docs
WHERE subscription_payments.missed_payment_date IS NOT NULL
GROUP BY 1
