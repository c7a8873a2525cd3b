-- Customers, active advances, limits and missed payments per cash-advance status.
SELECT cash_advance.status AS status,
       COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE cash_advance.has_active_cash_advance) AS active,
       SUM(cash_advance.cash_advance_limit_cents) / 100.0 AS limit_total,
       CAST(SUM(cash_advance.monthly_missed_payments.d_2) AS BIGINT) AS missed_payments
FROM customer_docs
GROUP BY 1
