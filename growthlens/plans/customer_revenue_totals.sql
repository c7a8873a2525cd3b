-- uses: priced_ledger
-- Per sender: rows, first and last dates, lifetime revenue and debit total.
SELECT sender_id, COUNT(*) AS transactions, MIN(date) AS first_date, MAX(date) AS last_date,
       SUM(COALESCE(revenue_bank_eft, 0) + COALESCE(mrr_amount, 0) + COALESCE(VAS_revenue, 0)) AS revenue,
       COALESCE(SUM(debit), 0.0) AS debit_total
FROM priced_ledger
WHERE sender_id IS NOT NULL
GROUP BY 1
